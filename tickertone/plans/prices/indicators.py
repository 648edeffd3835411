"""Jobs that report technical indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.indicators import with_bollinger_bands, with_indicators
from tickertone.operators.relational import get_latest_records
from tickertone.plans.inputs import (
    load_bars,
    load_closes,
    load_daily_sentiment,
    filter_to_watchlist,
)
from tickertone.schemas import TICKER_KEY
from tickertone.sources.landing import read_table


def technical_indicators(
    spark: SparkSession, data_dir: str, price: str = "adj_close"
) -> DataFrame:
    """Compute short-term simple and exponential moving averages, 7-bar RSI and MACD for each bar."""
    return with_indicators(load_bars(spark, data_dir, [price]), price)


def bollinger_bands(
    spark: SparkSession, data_dir: str, bars: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger Bands for each bar."""
    return with_bollinger_bands(load_closes(spark, data_dir), bars, deviations)


def indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's latest indicators and its most recent news sentiment as of that date."""
    bars = filter_to_watchlist(load_closes(spark, data_dir), data_dir)
    indicators = with_indicators(with_bollinger_bands(bars)).select(
        "ticker", "trade_date", "adj_close", "rsi_7", "macd", "lower_band", "upper_band"
    )
    latest_indicators = get_latest_records(indicators, TICKER_KEY, ["trade_date"])
    daily_sentiment = filter_to_watchlist(
        load_daily_sentiment(spark, data_dir), data_dir
    ).select(F.col("ticker").alias("news_ticker"), "news_date", "sentiment_avg")
    as_of_condition = (F.col("news_ticker") == F.col("ticker")) & (
        F.col("news_date") <= F.col("trade_date")
    )
    screen = get_latest_records(
        latest_indicators.join(daily_sentiment, as_of_condition, "left").drop(
            "news_ticker"
        ),
        TICKER_KEY,
        ["news_date"],
    )
    return (
        read_table(spark, data_dir, "watchlist")
        .select("ticker")
        .join(screen, "ticker", "left")
    )

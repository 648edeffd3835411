"""Backtests of rule-based strategies that serve as baselines for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sentiment import ZERO_SUM_TOLERANCE
from tickertone.operators.backtest import rule_results
from tickertone.operators.indicators import with_bollinger_bands, with_indicators
from tickertone.operators.stories import with_same_day_sentiment
from tickertone.plans.inputs import load_closes, load_daily_sentiment

OVERSOLD_RSI = 30

# An indicator must cross its threshold by this fraction of the price, so rounding errors never trigger a trade.
DEAD_BAND = 1e-6


def sentiment_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest going long on each ticker for one bar after every day with positive mean sentiment."""
    bars = with_same_day_sentiment(
        load_closes(spark, data_dir), load_daily_sentiment(spark, data_dir)
    )
    return rule_results(
        bars, {"good_news": F.col("sentiment_avg") > ZERO_SUM_TOLERANCE}
    ).drop("strategy")


def indicator_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest positive MACD, oversold RSI and price below the lower Bollinger Band against buy-and-hold."""
    price = F.col("adj_close")
    rules = {
        "macd": F.col("macd") > DEAD_BAND * price,
        "rsi": F.col("rsi_7") < OVERSOLD_RSI,
        "bollinger": F.col("lower_band") - price > DEAD_BAND * price,
        "hold": F.lit(True),
    }
    bars = with_indicators(with_bollinger_bands(load_closes(spark, data_dir)))
    return rule_results(bars, rules).drop("hold_return")

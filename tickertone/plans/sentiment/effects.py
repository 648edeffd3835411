"""Jobs that join news sentiment to prices and measure its relationship with returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sentiment import mood_label
from tickertone.functions.series import date_ordered_window, simple_return
from tickertone.operators.bars import get_bar_keys
from tickertone.operators.stories import (
    get_stories_with_known_at,
    with_sentiment_as_of_close,
    with_same_day_sentiment,
)
from tickertone.plans.inputs import (
    load_closes,
    load_daily_sentiment,
    load_price_rows,
    load_scorer,
)
from tickertone.sources.landing import read_table

MIN_PAIRS = 3
MIN_SPAN = 1e-9


def sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to its same-day story count and mean sentiment, using 0 for days without news."""
    return _load_bars_with_sentiment(spark, data_dir).fillna(0)


def sentiment_as_of_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the sentiment of news that became available since the previous close, including weekends."""
    stories = get_stories_with_known_at(read_table(spark, data_dir, "headlines"))
    bars = get_bar_keys(load_price_rows(spark, data_dir))
    return with_sentiment_as_of_close(bars, load_scorer(spark, data_dir).score(stories))


def sentiment_return_correlation(
    spark: SparkSession, data_dir: str, offsets: Sequence[int] = (-2, -1, 0, 1, 2)
) -> DataFrame:
    """Correlate each ticker's daily sentiment with its returns at each lead or lag offset, in bars.

    Days without news are excluded. The correlation is null if there are too few pairs or either series is constant.
    """
    bars = _load_bars_with_sentiment(spark, data_dir)
    bars_with_returns = bars.withColumn(
        "returns", simple_return(F.col("adj_close"), date_ordered_window())
    )
    pairs = _explode_lead_values(bars_with_returns, "returns", offsets)
    sentiment = F.when(F.isnotnull("ahead"), F.col("sentiment_avg"))
    returns = F.when(F.isnotnull("sentiment_avg"), F.col("ahead"))

    def has_variation(values: Column) -> Column:
        return F.max(values) - F.min(values) >= MIN_SPAN

    is_defined = (
        (F.count(sentiment) >= MIN_PAIRS)
        & has_variation(sentiment)
        & has_variation(returns)
    )
    pearson = F.try_divide(
        F.covar_pop(sentiment, returns), F.stddev_pop(sentiment) * F.stddev_pop(returns)
    )
    return pairs.groupBy("ticker", "bars_ahead").agg(
        F.count(sentiment).alias("n_pairs"),
        F.when(is_defined, pearson).alias("correlation"),
    )


def returns_by_sentiment_label(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compare forward returns after positive, negative, neutral and no-news days across all tickers."""
    label = F.coalesce(mood_label(F.col("sentiment_avg")), F.lit("no_news"))
    bars = _load_bars_with_sentiment(spark, data_dir).withColumn("label", label)
    future_price = F.col("ahead")
    price = F.col("adj_close")
    return (
        _explode_lead_values(bars, "adj_close", horizons)
        .filter(future_price.isNotNull())
        .groupBy("label", F.col("bars_ahead").alias("horizon"))
        .agg(
            F.count("*").alias("n_bars"),
            F.avg(future_price / price - 1).alias("mean_return"),
            F.avg((future_price > price).cast("int")).alias("up_share"),
        )
    )


def _load_bars_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_sentiment = load_daily_sentiment(spark, data_dir)
    return with_same_day_sentiment(
        load_closes(spark, data_dir), daily_sentiment, ["n_stories", "sentiment_avg"]
    )


def _explode_lead_values(
    bars: DataFrame, column: str, offsets: Sequence[int]
) -> DataFrame:
    """Explode each bar into one row per offset (``bars_ahead``), with the lead value of ``column`` as ``ahead``."""
    lead_structs = [
        F.struct(
            F.lit(n).alias("bars_ahead"),
            F.lead(column, n).over(date_ordered_window()).alias("ahead"),
        )
        for n in offsets
    ]
    return bars.withColumn("views", F.array(*lead_structs)).select(
        *bars.columns, F.inline("views")
    )

"""Deduplicate collected headlines into stories and aggregate their daily sentiment.

A story is a unique ticker, timestamp and headline, all matched exactly. Rows are grouped by that
full key before being aggregated by day, which avoids data skew from high-volume tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import (
    LABEL_THRESHOLD,
    fixed_point_mean,
    to_fixed_point,
)
from tickertone.functions.series import expanding_window, unbounded_window
from tickertone.functions.times import utc_day, utc_midnight
from tickertone.functions.values import preference_rank
from tickertone.operators.relational import join_history
from tickertone.schemas import BAR_KEY, PROVIDERS, STORY_KEY

CLOSING_HOUR_UTC = 21


def is_valid_story() -> Column:
    """Return whether a row has a timestamp and a non-empty headline (whitespace-only is valid). Never null."""
    return (
        F.isnotnull("published_at")
        & F.isnotnull("headline")
        & (F.col("headline") != "")
    )


def news_date() -> Column:
    """Return the UTC publication date."""
    return utc_day(F.col("published_at")).alias("news_date")


def deduplicate_stories(headlines: DataFrame) -> DataFrame:
    """Return the valid stories, deduplicated across fetches and providers."""
    return headlines.filter(is_valid_story()).select(*STORY_KEY).distinct()


def story_dedup_key() -> Column:
    """Return a string deduplication key that uniquely identifies a story."""
    return F.concat_ws(
        " ", F.unix_micros("published_at"), F.length("ticker"), "ticker", "headline"
    )


def select_first_copies(
    copies: DataFrame, order_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return each story's first copy by provider priority, then ``order_cols``, with ``n_copies`` and ``agg_exprs``."""
    provider_rank = preference_rank(F.col("provider"), PROVIDERS).alias("rank")
    stories = copies.groupBy(*STORY_KEY).agg(
        F.min(F.struct(provider_rank, *order_cols, "provider")).alias("first"),
        F.count("*").alias("n_copies"),
        *agg_exprs,
    )
    return stories.select(
        *STORY_KEY, "first.*", *stories.drop(*STORY_KEY, "first").columns
    ).drop("rank")


def count_items_by_provider(items: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count distinct items from ``parse_feed_items`` per watchlist ticker: one row per provider, plus ``all``."""
    provider_groups = {name: [name] for name in PROVIDERS} | {"all": list(PROVIDERS)}

    def count_items(providers: list[str]) -> Column:
        matches_provider = F.col("provider").isin(providers)
        # Every response has exactly one row at position 0, or at -1 if it has no items.
        return F.struct(
            F.count_if(matches_provider & (F.col("pos") <= 0)).alias("n_responses"),
            F.count_if(matches_provider & F.col("delivered")).alias("n_articles"),
        )

    counts = items.groupBy("ticker").agg(
        F.array(*map(count_items, provider_groups.values())).alias("counts")
    )
    return (
        watchlist.join(counts, "ticker", "left")
        .select(
            "ticker",
            "counts",
            F.posexplode(F.lit(list(provider_groups))).alias("place", "provider"),
        )
        .withColumn("counts", F.get("counts", "place"))
        .select("ticker", "provider", "counts.*")
        .fillna(0)
    )


def aggregate_daily_sentiment(scored_stories: DataFrame) -> DataFrame:
    """Compute mean sentiment and total, positive and negative story counts per ticker and UTC date.

    ``points`` is the exact fixed-point sum of the scores, in ten-thousandths.
    """
    score = F.col("sentiment")
    daily_totals = scored_stories.groupBy("ticker", news_date()).agg(
        F.count("*").alias("n_stories"),
        F.sum(to_fixed_point(score)).alias("points"),
        F.count_if(score >= LABEL_THRESHOLD).alias("n_positive"),
        F.count_if(score <= -LABEL_THRESHOLD).alias("n_negative"),
    )
    return daily_totals.withColumn(
        "sentiment_avg", fixed_point_mean(F.col("points"), F.col("n_stories"))
    )


def with_same_day_sentiment(
    bars: DataFrame,
    daily_sentiment: DataFrame,
    columns: Sequence[str] = ("sentiment_avg",),
) -> DataFrame:
    """Add ``columns`` from ``aggregate_daily_sentiment`` for each bar's date, or null if it has no news.

    News on dates without a bar is dropped, and news after the close is attributed to that day's bar,
    which introduces look-ahead bias. ``with_sentiment_as_of_close`` avoids both problems.
    """
    sentiment_df = daily_sentiment.select(
        "ticker", F.col("news_date").alias("trade_date"), *columns
    )
    # Use a sort-merge join, not a broadcast: both sides grow with the data and are already partitioned by the join key.
    return bars.join(sentiment_df.hint("merge"), list(BAR_KEY), "left")


def get_stories_with_known_at(headlines: DataFrame) -> DataFrame:
    """Return each story with ``known_at``: the later of its publication time and first fetch time."""
    stories = headlines.filter(is_valid_story()).groupBy(*STORY_KEY)
    return stories.agg(
        F.greatest("published_at", F.min("fetched_at")).alias("known_at")
    )


def with_sentiment_as_of_close(
    bars: DataFrame, scored_stories: DataFrame, closing_hour: int = CLOSING_HOUR_UTC
) -> DataFrame:
    """For each bar, aggregate the scored ``get_stories_with_known_at`` rows that became known since the prior close.

    Stories from dates before a ticker's first bar, or after its last close, are dropped. This as-of
    join aggregates stories by day and unions them with the bars, so it never builds story-bar pairs.
    """
    known_date = utc_day(F.col("known_at"))
    close_time = F.timestamp_seconds(
        F.unix_seconds(utc_midnight(known_date)) + closing_hour * 3600
    )
    effective_date = F.date_add(
        known_date, (F.col("known_at") > close_time).cast("int")
    )
    daily_news = scored_stories.groupBy(
        "ticker", known_date.alias("known_on"), effective_date.alias("day")
    ).agg(
        F.count("*").alias("n_stories"),
        F.sum(to_fixed_point(F.col("sentiment"))).alias("points"),
    )
    bar_dates = bars.select(*BAR_KEY, F.col("trade_date").alias("day"))

    descending_window = Window.partitionBy("ticker").orderBy(
        F.desc("day"), F.desc_nulls_last("trade_date")
    )
    timeline = bar_dates.unionByName(daily_news, allowMissingColumns=True).withColumns(
        {
            "trade_date": F.min("trade_date").over(expanding_window(descending_window)),
            "first_date": F.min("trade_date").over(unbounded_window(descending_window)),
        }
    )
    is_in_range = F.isnull("known_on") | (F.col("known_on") >= F.col("first_date"))
    return (
        timeline.filter(F.isnotnull("trade_date") & is_in_range)
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("n_stories").alias("n_stories"),
            fixed_point_mean(F.sum("points"), F.sum("n_stories")).alias(
                "sentiment_avg"
            ),
        )
        .fillna(0)
    )


def summarize_news_by_range(ranges: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return item and story counts and the first and last publication times for each range with news.

    A range runs from midnight on ``start_date`` to midnight on ``end_date``, both inclusive. News is
    pre-aggregated into two groups per ticker and day: exactly at midnight, and the rest of the day.
    """
    published_at = F.col("published_at")
    stories = (
        headlines.filter(is_valid_story())
        .groupBy(*STORY_KEY)
        .agg(F.count_distinct("item_id").alias("n_items"))
        .withColumns(
            {"n_stories": F.lit(1), "first_at": published_at, "last_at": published_at}
        )
    )
    agg_exprs = [
        F.sum("n_items").alias("n_items"),
        F.sum("n_stories").alias("n_stories"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    at_midnight = (published_at == utc_midnight(utc_day(published_at))).alias(
        "at_midnight"
    )
    daily_totals = stories.groupBy("ticker", news_date(), at_midnight).agg(*agg_exprs)
    start = utc_midnight(F.col("start_date"))
    end = utc_midnight(F.col("end_date"))
    is_in_range = (F.col("first_at") >= start) & (F.col("last_at") <= end)
    return (
        join_history(ranges, daily_totals, is_in_range)
        .groupBy(*ranges.columns)
        .agg(*agg_exprs)
    )

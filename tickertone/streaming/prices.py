"""Streaming jobs for incoming price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickertone.functions.sentiment import to_fixed_point
from tickertone.operators.bars import DOWNLOAD_ORDER, is_valid_bar
from tickertone.operators.indicators import with_indicators
from tickertone.operators.stores import SeriesStore, upsert_totals
from tickertone.operators.stories import is_valid_story, news_date
from tickertone.plans.inputs import load_pinned_scorer
from tickertone.schemas import BAR_KEY
from tickertone.session import get_job_dir
from tickertone.sources.landing import stream_table
from tickertone.sources.tables import VersionedTable
from tickertone.streaming.news import (
    sentiment_avg_from_totals,
    sum_columns,
    deduplicate_story_stream,
)
from tickertone.streaming.repeats import STATE_TTL_SECONDS, StreamDeduplicator
from tickertone.streaming.runner import (
    run_available_now,
    foreach_batch,
    foreach_batch_with_id,
)

INDICATORS_SCHEMA = (
    "ticker string, trade_date date, adj_close double, sma_3 double, sma_5 double, ema_3 double,"
    " ema_5 double, rsi_7 double, macd double"
)
DAILY_TOTALS_WITH_BAR_SCHEMA = (
    "ticker string, trade_date date, bar struct<fetched_at: timestamp, bar_id: bigint, adj_close: double>,"
    " n_stories bigint, points bigint, batch_no bigint"
)


def stream_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain moving averages, RSI and MACD, recomputing from the date of any late or restated bar onward."""
    job_dir = get_job_dir(spark, "stream_indicators", out_dir)
    table = VersionedTable(
        spark, f"{job_dir}/live_indicators", BAR_KEY, INDICATORS_SCHEMA, "trade_date"
    )
    bar_stream = stream_table(spark, data_dir, "price_bars", job_dir)
    run_available_now(
        spark, indicators_writer(bar_stream, SeriesStore(spark, job_dir), table)
    )
    return table.read()


def indicators_writer(
    price_bars: DataFrame, store: SeriesStore, table: VersionedTable
) -> DataStreamWriter:
    """Build a writer that merges each batch into ``store`` and upserts the indicators that may have changed."""

    def process_batch(batch: DataFrame) -> None:
        store.merge(batch)
        table.upsert(
            with_indicators(store.advance(batch.filter(is_valid_bar()))).filter(
                "affected"
            )
        )

    return foreach_batch(price_bars, process_batch, f"{table.path}/_progress")


def stream_sentiment_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_seconds: int = STATE_TTL_SECONDS,
) -> DataFrame:
    """Join each bar to same-day news sentiment, regardless of arrival order.

    A stream-stream join cannot update emitted rows or wait indefinitely for late data. Instead, both streams
    are upserted into one row per ticker and date, which holds the latest bar and the story totals.
    """
    job_dir = get_job_dir(spark, "stream_sentiment_join", out_dir)
    scorer = load_pinned_scorer(spark, data_dir, job_dir)
    deduplicator = StreamDeduplicator(spark, f"{job_dir}/seen_stories", state_seconds)
    table = VersionedTable(
        spark,
        f"{job_dir}/live_sentiment_join",
        BAR_KEY,
        DAILY_TOTALS_WITH_BAR_SCHEMA,
        "trade_date",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = {
            "n_stories": F.isnotnull("headline").cast("bigint"),
            "points": to_fixed_point(F.col("sentiment")),
        }
        scored = scorer.score(batch, fill=False).withColumns(increments)
        upsert_totals(
            table,
            scored,
            batch_id,
            F.max("bar").alias("bar"),
            *sum_columns(*increments),
        )

    bars = stream_table(spark, data_dir, "price_bars", job_dir).filter(is_valid_bar())
    stories = deduplicate_story_stream(
        stream_table(spark, data_dir, "headlines", job_dir).filter(is_valid_story()),
        deduplicator,
    )
    combined_stream = bars.select(
        *BAR_KEY, F.struct(*DOWNLOAD_ORDER, "adj_close").alias("bar")
    ).unionByName(
        stories.withColumn("trade_date", news_date()).drop("published_at"),
        allowMissingColumns=True,
    )
    run_available_now(
        spark,
        foreach_batch_with_id(
            combined_stream, deduplicator.dropping_older(process_batch), table
        ),
    )
    totals_with_bar = table.read().filter(F.isnotnull("bar"))
    return totals_with_bar.select(
        *BAR_KEY, "bar.adj_close", "n_stories", sentiment_avg_from_totals("n_stories")
    )

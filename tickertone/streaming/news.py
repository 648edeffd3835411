"""Streaming jobs for provider responses, headlines and posts.

Streaming state only deduplicates within the last ``state_seconds``; the ``repeats`` module handles older duplicates.
Text is scored per micro-batch, so there is no limit on lexicon size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sentiment import fixed_point_mean, to_fixed_point
from tickertone.functions.times import utc_day
from tickertone.operators.matching import extract_cashtag_posts, watched_symbols
from tickertone.operators.stores import (
    DATED_STORY_SCHEMA,
    DATED_STORY_KEY,
    upsert_totals,
)
from tickertone.operators.stories import (
    aggregate_daily_sentiment,
    is_valid_story,
    news_date,
    story_dedup_key,
)
from tickertone.plans.inputs import load_pinned_scorer
from tickertone.schemas import DEFAULT_END, DEFAULT_START, NEWS_DAY_KEY, STORY_KEY
from tickertone.session import run_in_parallel, get_job_dir
from tickertone.sources.landing import read_table, stream_table
from tickertone.sources.news_feeds import WHOLE_RESPONSE_POS, parse_feed_items
from tickertone.sources.tables import VersionedTable
from tickertone.streaming.repeats import STATE_TTL_SECONDS, StreamDeduplicator
from tickertone.streaming.runner import run_available_now, foreach_batch_with_id

UNREADABLE_RESPONSES_SCHEMA = "response_id bigint, ticker string, provider string, reason string, raw string, fetch_date date"
DAILY_TOTALS_SCHEMA = (
    "ticker string, news_date date, n_stories bigint, points bigint, batch_no bigint"
)
WINDOW_TOTALS_SCHEMA = "day date, ticker string, window_start timestamp, n_posts bigint, points bigint, batch_no bigint"


def stream_news_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    state_seconds: int = STATE_TTL_SECONDS,
) -> DataFrame:
    """Deduplicate and score the stories in incoming responses, and upsert them into the feed table.

    Unreadable responses are quarantined once each in ``unreadable_responses``, with their payload. A single stream
    writes both tables, so each response is parsed once and deduplication state expires for both record types.
    """
    job_dir = get_job_dir(spark, "stream_news_ingest", out_dir)
    items = parse_feed_items(
        stream_table(spark, data_dir, "news_responses", job_dir),
        start,
        end,
        details=["fetched_at"],
    )
    scorer = load_pinned_scorer(spark, data_dir, job_dir)
    deduplicator = StreamDeduplicator(spark, f"{job_dir}/seen_stories", state_seconds)
    feed = VersionedTable(
        spark,
        f"{job_dir}/live_feed",
        DATED_STORY_KEY,
        f"{DATED_STORY_SCHEMA}, sentiment double",
        "news_date",
    )
    quarantine = get_unreadable_responses_table(spark, job_dir)

    def process_batch(batch: DataFrame, _: int) -> None:
        stories = scorer.score(
            batch.filter(F.isnull("unreadable")).select(*STORY_KEY, news_date())
        )
        unreadable = batch.filter(F.isnotnull("unreadable")).select(
            "ticker", "unreadable.*"
        )
        run_in_parallel(
            spark, [lambda: feed.upsert(stories), lambda: quarantine.upsert(unreadable)]
        )

    run_available_now(
        spark,
        foreach_batch_with_id(
            deduplicate_stories_and_errors(items, deduplicator),
            deduplicator.dropping_older(process_batch),
            feed,
        ),
    )
    return feed.read().drop("news_date")


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_seconds: int = STATE_TTL_SECONDS,
) -> DataFrame:
    """Maintain daily sentiment per ticker. Late stories update their own news date, and duplicates are ignored."""
    job_dir = get_job_dir(spark, "stream_daily_sentiment", out_dir)
    scorer = load_pinned_scorer(spark, data_dir, job_dir)
    deduplicator = StreamDeduplicator(spark, f"{job_dir}/seen_stories", state_seconds)
    table = VersionedTable(
        spark,
        f"{job_dir}/live_daily_sentiment",
        NEWS_DAY_KEY,
        DAILY_TOTALS_SCHEMA,
        "news_date",
    )

    def process_batch(stories: DataFrame, batch_id: int) -> None:
        upsert_totals(
            table,
            aggregate_daily_sentiment(scorer.score(stories)),
            batch_id,
            *sum_columns("n_stories", "points"),
        )

    headline_stream = stream_table(spark, data_dir, "headlines", job_dir).filter(
        is_valid_story()
    )
    run_available_now(
        spark,
        foreach_batch_with_id(
            deduplicate_story_stream(headline_stream, deduplicator),
            deduplicator.dropping_older(process_batch),
            table,
        ),
    )
    return table.read().select(
        *NEWS_DAY_KEY, "n_stories", sentiment_avg_from_totals("n_stories")
    )


def stream_cashtag_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
    state_seconds: int = STATE_TTL_SECONDS,
) -> DataFrame:
    """Track post count and average sentiment for each watchlist ticker over sliding windows."""
    job_dir = get_job_dir(spark, "stream_cashtag_windows", out_dir)
    scorer = load_pinned_scorer(spark, data_dir, job_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    deduplicator = StreamDeduplicator(spark, f"{job_dir}/seen_posts", state_seconds)
    key = ["day", "ticker", "window_start"]
    table = VersionedTable(
        spark, f"{job_dir}/live_cashtag_windows", key, WINDOW_TOTALS_SCHEMA, "day"
    )

    def process_batch(posts: DataFrame, batch_id: int) -> None:
        window_totals = cashtag_windows(
            scorer.score(posts, "body"), watchlist, length, slide
        )
        dated_totals = window_totals.withColumn("day", utc_day(F.col("window_start")))
        upsert_totals(table, dated_totals, batch_id, *sum_columns("n_posts", "points"))

    post_stream = extract_cashtag_posts(
        stream_table(spark, data_dir, "social_posts", job_dir)
    ).filter(F.isnotnull("created_at"))
    posts = deduplicator.drop_recent(
        post_stream, F.col("post_id").cast("string"), utc_day(F.col("created_at"))
    )
    run_available_now(
        spark,
        foreach_batch_with_id(posts, deduplicator.dropping_older(process_batch), table),
    )
    return table.read().select(
        "ticker", "window_start", "n_posts", sentiment_avg_from_totals("n_posts")
    )


def deduplicate_story_stream(
    headlines: DataFrame, deduplicator: StreamDeduplicator
) -> DataFrame:
    """Deduplicate a stream of stories against the state store."""
    stories = headlines.filter(
        F.isnotnull("published_at") & F.isnotnull("headline")
    ).select(*STORY_KEY)
    return deduplicator.drop_recent(stories, story_dedup_key(), news_date())


def deduplicate_stories_and_errors(
    items: DataFrame, deduplicator: StreamDeduplicator
) -> DataFrame:
    """Deduplicate the stories and ``unreadable`` responses from ``parse_feed_items`` against the state store."""
    is_unreadable = (F.col("pos") == WHOLE_RESPONSE_POS) & F.isnotnull("reason")
    error_details = F.struct(
        "response_id",
        "provider",
        "reason",
        "raw",
        utc_day(F.col("fetched_at")).alias("fetch_date"),
    )
    stories_and_errors = items.filter(
        is_unreadable | F.col("delivered") & F.isnull("reason")
    )
    records = stories_and_errors.select(
        *STORY_KEY, F.when(is_unreadable, error_details).alias("unreadable")
    )
    dedup_key = F.coalesce(
        F.col("unreadable.response_id").cast("string"), story_dedup_key()
    )
    return deduplicator.drop_recent(
        records, dedup_key, F.coalesce("unreadable.fetch_date", news_date())
    )


def get_unreadable_responses_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table of responses that ``stream_news_ingest`` quarantined in ``job_dir``, dated by fetch date."""
    return VersionedTable(
        spark,
        f"{job_dir}/unreadable_responses",
        ["fetch_date", "response_id"],
        UNREADABLE_RESPONSES_SCHEMA,
        "fetch_date",
    )


def cashtag_windows(
    scored_posts: DataFrame, watchlist: DataFrame, length: str, slide: str
) -> DataFrame:
    """Count distinct posts from ``extract_cashtag_posts`` and sum their ``points`` per watchlist ticker and window.

    The watchlist is joined after aggregation, once heavily tagged symbols are reduced to one row per window.
    """
    return (
        scored_posts.withColumn("symbol", F.explode(F.array_distinct("symbols")))
        .groupBy("symbol", F.window("created_at", length, slide))
        .agg(
            F.count("*").alias("n_posts"),
            F.sum(to_fixed_point(F.col("sentiment"))).alias("points"),
        )
        .join(watched_symbols(watchlist), "symbol")
        .select(
            "ticker", F.col("window.start").alias("window_start"), "n_posts", "points"
        )
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sentiment_avg_from_totals(count_column: str) -> Column:
    """Compute ``sentiment_avg`` from stored totals, defaulting to 0 when the count is zero."""
    return F.coalesce(
        fixed_point_mean(F.col("points"), F.col(count_column)), F.lit(0.0)
    ).alias("sentiment_avg")

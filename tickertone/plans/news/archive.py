"""Jobs that process the archive of collected headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import fixed_point_mean, to_fixed_point
from tickertone.functions.times import is_weekend
from tickertone.operators.bars import get_bar_keys
from tickertone.operators.stores import StoryStore
from tickertone.operators.stories import (
    deduplicate_stories,
    select_first_copies,
    is_valid_story,
    news_date,
    summarize_news_by_range,
)
from tickertone.plans.inputs import (
    load_price_rows,
    load_requests,
    load_scorer,
    load_pinned_scorer,
)
from tickertone.schemas import BAR_KEY, RANGE_KEY, STORY_KEY
from tickertone.session import get_job_dir
from tickertone.sources.landing import read_table, stream_table
from tickertone.streaming.runner import run_available_now, foreach_batch

# Sketches of 2**14 hashes are exact up to that count and have a standard error of 0.8% beyond it.
SKETCH_BITS = 14


def news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived stories, returning each story's first copy and its number of copies."""
    valid_headlines = (
        read_table(spark, data_dir, "headlines")
        .filter(is_valid_story())
        .drop("fetched_at")
        .distinct()
    )
    return select_first_copies(valid_headlines, ["item_id"])


def news_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the collected headlines into a deduplicated story table in micro-batches.

    Rows without a timestamp or text are quarantined in ``refused_headlines``. A rerun with the same
    ``out_dir`` resumes from the checkpoint and processes only unfinished batches.
    """
    job_dir = get_job_dir(spark, "news_store_merge", out_dir)
    store = StoryStore(spark, job_dir, load_pinned_scorer(spark, data_dir, job_dir))
    headline_stream = stream_table(spark, data_dir, "headlines", job_dir)
    run_available_now(
        spark,
        foreach_batch(
            headline_stream, store.merge, f"{job_dir}/progress/news_store_merge"
        ),
    )
    return store.stories.read().drop("news_date")


def news_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid news in each run request's date range, before any model is run."""
    requests = load_requests(spark, data_dir).select("request_id", *RANGE_KEY)
    news_summary = summarize_news_by_range(
        requests, read_table(spark, data_dir, "headlines")
    ).drop(*RANGE_KEY)
    return (
        requests.select("request_id").join(news_summary, "request_id", "left").fillna(0)
    )


def news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker, count the bars that have news and the stories that have no bar on the same day."""
    bars = get_bar_keys(load_price_rows(spark, data_dir)).withColumn(
        "has_bar", F.lit(True)
    )
    stories = deduplicate_stories(read_table(spark, data_dir, "headlines"))
    daily_counts = stories.groupBy("ticker", news_date().alias("trade_date")).agg(
        F.count("*").alias("n")
    )
    n_unmatched = F.when(F.isnull("has_bar"), F.col("n"))
    return (
        bars.join(daily_counts, list(BAR_KEY), "full")
        .groupBy("ticker")
        .agg(
            F.count("has_bar").alias("n_bars"),
            F.sum("n").alias("n_stories"),
            F.count_if(F.col("has_bar") & F.isnotnull("n")).alias("n_bars_with_news"),
            F.sum(n_unmatched).alias("n_lost"),
            F.sum(F.when(is_weekend(F.col("trade_date")), n_unmatched)).alias(
                "n_lost_weekend"
            ),
        )
        .fillna(0)
    )


def provider_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers by story count, exclusives, shared stories delivered first, and mean sentiment."""
    provider_stories = (
        read_table(spark, data_dir, "headlines")
        .filter(is_valid_story())
        .groupBy(*STORY_KEY, "provider")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    story_window = Window.partitionBy(*STORY_KEY)
    flagged_stories = provider_stories.withColumns(
        {
            "is_shared": F.count("*").over(story_window) > 1,
            "is_first": F.col("fetched_at") == F.min("fetched_at").over(story_window),
        }
    )
    ticker_stats = (
        load_scorer(spark, data_dir)
        .score(flagged_stories)
        .groupBy("provider", "ticker")
        .agg(
            F.count("*").alias("n_stories"),
            F.count_if(~F.col("is_shared")).alias("n_exclusive"),
            F.count_if(F.col("is_shared") & F.col("is_first")).alias("n_first"),
            F.sum(to_fixed_point(F.col("sentiment"))).alias("points"),
        )
    )
    return ticker_stats.groupBy("provider").agg(
        *[F.sum(name).alias(name) for name in ("n_stories", "n_exclusive", "n_first")],
        F.count("*").alias("n_tickers"),
        fixed_point_mean(F.sum("points"), F.sum("n_stories")).alias("sentiment_avg"),
    )


def approx_story_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct story and ticker counts per provider and month, with totals, in one pass.

    Only sketches are shuffled. Theta sketches keep the smallest hashes, so an estimate depends only on
    the set of stories and is unaffected by duplicates or row order.
    """
    sketches = (
        read_table(spark, data_dir, "headlines")
        .filter(is_valid_story())
        .groupBy("provider", F.trunc(news_date(), "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(F.xxhash64(*STORY_KEY), SKETCH_BITS).alias("stories"),
            F.theta_sketch_agg(F.xxhash64("ticker"), SKETCH_BITS).alias("tickers"),
        )
    )
    grouping_levels = F.lit(["provider_month", "provider", "month", "total"])
    estimates = sketches.cube("provider", "month").agg(
        grouping_levels[F.grouping_id().cast("int")].alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("stories", SKETCH_BITS)).alias(
            "n_stories"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("tickers", SKETCH_BITS)).alias(
            "n_tickers"
        ),
    )
    news_month = (
        F.col("month").cast("string").substr(1, len("yyyy-MM")).alias("news_month")
    )
    report = estimates.select(
        "level", "provider", news_month, "n_rows", "n_stories", "n_tickers"
    )
    return report.fillna("all")

"""Jobs that build, refresh and monitor the feature table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import utc_midnight
from tickertone.operators.bars import is_valid_bar
from tickertone.operators.features import build_features, drop_incomplete_rows
from tickertone.operators.relational import get_latest_records
from tickertone.operators.stores import FeatureStore
from tickertone.operators.stories import aggregate_daily_sentiment
from tickertone.plans.inputs import (
    FEATURE_INPUTS,
    get_feature_table,
    load_features,
    load_price_rows,
    load_scorer,
    load_pinned_scorer,
)
from tickertone.plans.prices.downloads import price_load
from tickertone.schemas import BAR_KEY, BAR_VALUES, DEFAULT_END, DEFAULT_START, FEATURES
from tickertone.session import get_job_dir
from tickertone.sources.landing import read_table, get_stored_input_table
from tickertone.sources.news_feeds import filter_delivered_items, parse_feed_items
from tickertone.sources.provenance import snapshot_landed_tables

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one model-ready row per bar: 19 features, with nulls filled with 0, and the next bar's direction.

    Model jobs that use ``out_dir`` as their data directory read this table instead of rebuilding it.
    A fingerprint of the inputs is stored with the table, so those jobs reject it as stale if the inputs change.
    """
    job_dir = get_job_dir(spark, "feature_table", out_dir)
    input_snapshot = snapshot_landed_tables(spark, data_dir, FEATURE_INPUTS)
    return get_feature_table(spark, job_dir, input_snapshot).replace(
        load_features(spark, data_dir)
    )


def download_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Build and store the feature table end to end from price downloads and provider responses.

    For each ticker and day, the bar is the last line with a positive adjusted close in the latest download.
    All dated items from the five feeds are used, including duplicate stories. The job writes ``rejected_downloads``,
    ``price_bars`` and ``feature_table``, so indicator, model and backtest jobs can read its ``out_dir``.
    """
    job_dir = get_job_dir(spark, "download_features", out_dir)
    input_snapshot = snapshot_landed_tables(
        spark, data_dir, ["price_files", "news_responses", "lexicon"]
    )
    valid_bars = price_load(spark, data_dir, job_dir, start, end).filter(is_valid_bar())
    fetch_times = read_table(spark, data_dir, "price_files").select(
        "file_id", "fetched_at"
    )
    latest_bars = get_latest_records(
        valid_bars.join(fetch_times, "file_id"),
        BAR_KEY,
        ("fetched_at", "file_id", "line_no"),
    )
    bars = get_stored_input_table(spark, job_dir, "price_bars").replace(
        latest_bars.withColumn("bar_id", F.xxhash64(*BAR_KEY))
    )

    items = filter_delivered_items(
        parse_feed_items(read_table(spark, data_dir, "news_responses"), start, end)
    )
    scored_news = load_scorer(spark, data_dir).score(
        items.filter(F.isnotnull("published_at")).distinct()
    )
    features = build_features(
        bars.select(*BAR_KEY, "file_id", *BAR_VALUES),
        aggregate_daily_sentiment(scored_news),
    )
    return get_feature_table(spark, job_dir, input_snapshot).replace(features)


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2025, 9, 1),
) -> DataFrame:
    """Incrementally update a stored feature table with the prices and news fetched on or after ``since``.

    If the table does not exist, it is first built from the data fetched earlier. ``is_new`` flags the
    rows that were not in this initial load.
    """
    job_dir = get_job_dir(spark, "feature_refresh", out_dir)
    store = FeatureStore(spark, job_dir, load_pinned_scorer(spark, data_dir, job_dir))
    prices = load_price_rows(spark, data_dir)
    headlines = read_table(spark, data_dir, "headlines")
    is_update = F.col("fetched_at") >= utc_midnight(F.lit(since))
    if not store.features.exists():
        store.merge(prices.filter(~is_update), headlines.filter(~is_update))
    store.merge(prices.filter(is_update), headlines.filter(is_update))
    return store.features.read()


def drop_incomplete(
    spark: SparkSession, data_dir: str, required: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the feature rows that have no missing ``required`` feature before zero-filling."""
    return drop_incomplete_rows(load_features(spark, data_dir, fill=False), required)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's monthly quantiles across all tickers to monitor feature drift."""
    probabilities = list(QUANTILES.values())
    quantile_aggs = [
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in FEATURES
    ]
    monthly_quantiles = (
        load_features(spark, data_dir)
        .groupBy(F.trunc("trade_date", "month").alias("trade_month"))
        .agg(F.count("*").alias("n_rows"), *quantile_aggs)
        .unpivot(["trade_month", "n_rows"], list(FEATURES), "feature", "estimates")
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return monthly_quantiles.select("trade_month", "feature", "n_rows", *quantile_cols)

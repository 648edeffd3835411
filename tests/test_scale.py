"""Tests that query plans stay in the JVM, push down filters and projections, and mitigate key skew."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LEXICON,
    assert_results_equal,
    utc_timestamp,
    make_bar_rows,
    configured,
    day,
    run_sql_definition,
    make_dataframe,
    write_landing_tables,
    sample_dir,
)
from tickertone import jobs
from tickertone.operators import matching
from tickertone.operators.relational import skew_safe_join
from tickertone.operators.scoring import SentimentScorer
from tickertone.session import get_job_dir, get_shared_dir

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_SHUFFLE_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

# Maximum number of shuffles per job when none of its tables is small enough to broadcast.
SHUFFLE_COUNTS = {
    "price_validate": 0,
    "news_yahoo": 1,
    "sentiment_score": 1,
    "daily_sentiment": 2,
    "technical_indicators": 2,
    "indicator_strategy_backtest": 2,
    "approx_story_counts": 2,
    "drop_incomplete": 4,
    "sequence_windows": 4,
    "sentiment_as_of_close": 4,
    "sentiment_strategy_backtest": 4,
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(spark, name):
    with configured(spark, NO_BROADCAST):
        plan = get_physical_plan(getattr(jobs, name)(spark, sample_dir("sf0.001")))
    assert plan.count("Exchange ") <= SHUFFLE_COUNTS[name]
    for operator in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
    ):
        assert operator not in plan


def test_predicate_pushdown_and_column_pruning_apply_to_both_scans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            jobs.sentiment_join(spark, sample_dir("sf0.001")).filter("ticker = 'ZQVT'")
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    for scan in scans:
        assert "EqualTo(ticker,ZQVT)" in scan
        assert "open_price" not in scan and "provider" not in scan


def test_daily_leaders_apply_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(jobs.daily_sentiment_leaders(spark, sample_dir("sf0.001")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_hot_ticker_requests_are_distributed_across_partitions(spark, tmp_path):
    requests = [
        (n, "HOT", day(0), day(50), None, None, utc_timestamp("2025-09-01"))
        for n in range(2_000)
    ]
    data_dir = write_landing_tables(
        tmp_path, run_requests=requests, price_bars=make_bar_rows("HOT", [1.0] * 50)
    )
    with configured(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "64"}):
        partition_sizes = get_partition_sizes(jobs.price_scan(spark, data_dir))
    assert sum(partition_sizes) == 2_000 * 50
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.parametrize("name", ["cashtag_match", "news_ticker_match"])
def test_aqe_splits_skewed_symbol_when_watchlist_is_not_broadcast(spark, name):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    data_dir = get_job_dir(spark, "many_files")
    for table_name in ("social_posts", "wire_articles", "watchlist"):
        df = spark.read.parquet(f"{sample_dir('sf0.01')}/{table_name}.parquet")
        df.repartition(4).write.parquet(f"{data_dir}/{table_name}.parquet")
    with configured(spark, NO_BROADCAST | skew_join_conf):
        result_df = getattr(jobs, name)(spark, data_dir)
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("name", ["cashtag_match", "news_ticker_match"])
def test_salted_join_matches_sql_definition(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(matching, "MAX_PLAIN_TICKERS", 0)
    with configured(spark, NO_BROADCAST):
        assert_results_equal(
            getattr(jobs, name)(spark, awkward_dir),
            run_sql_definition(awkward_dir, name),
        )


def test_skewed_symbol_is_distributed_without_aqe(spark):
    mentions_df = spark.range(6_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 'T0', 'T' || id) symbol"
    )
    watchlist_df = spark.range(-1, matching.MAX_PLAIN_TICKERS).selectExpr(
        "if(id < 0, 't0', 'T' || id) ticker"
    )
    with configured(spark, NO_BROADCAST | FIXED_SHUFFLE_PARTITIONS):
        partition_sizes = get_partition_sizes(
            matching.with_tickers(mentions_df, watchlist_df)
        )
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 8_000 / 3


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_rows", [0, 900])
def test_skew_safe_join_matches_plain_join_with_hot_null_and_unmatched_keys(
    spark, how, n_rows
):
    skewed_df = spark.range(n_rows, numPartitions=5).selectExpr(
        "array(1, 1, null, 2, id)[id % 5] word", "id % 7 detail"
    )
    lookup_df = spark.range(1, 1_000, 2).selectExpr("id word", "-id weight")
    with configured(spark, NO_BROADCAST):
        assert_results_equal(
            skew_safe_join(skewed_df, lookup_df, "word", how),
            skewed_df.join(lookup_df, "word", how),
        )


def test_duplicate_texts_are_distributed_across_partitions_with_large_lexicon(
    spark, scorer
):
    texts_df = spark.range(6_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'very good', 'not bad ' || id) headline"
    )
    with configured(spark, NO_BROADCAST | FIXED_SHUFFLE_PARTITIONS):
        scored_df = SentimentScorer(
            make_dataframe(spark, LEXICON, "lexicon"), max_inline_tokens=0
        ).score(texts_df)
        assert_results_equal(scored_df, scorer.score(texts_df))
        assert (
            max(get_partition_sizes(scored_df.filter("sentiment is not null")))
            < 6_000 / 4
        )


def test_job_dir_is_under_session_checkpoint_dir(spark):
    assert get_job_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))

"""Tests that merges produce the same tables regardless of batching, replays or interruptions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.awkward import HEADLINES, PRICE_BARS
from tests.support import (
    assert_results_equal,
    make_bar_rows,
    configured,
    day,
    run_sql_definition,
    make_dataframe,
    stopping_at,
)
from tickertone.operators.bars import get_latest_bars
from tickertone.operators.features import build_features
from tickertone.operators.stores import (
    BarStore,
    FeatureStore,
    StoryStore,
    upsert_totals,
)
from tickertone.sources.tables import VersionedTable


def split_into_batches(spark, rows, table_name, n_batches, seed):
    shuffled_rows = random.Random(seed).sample(rows, len(rows))
    return [
        make_dataframe(spark, shuffled_rows[offset::n_batches], table_name)
        for offset in range(n_batches)
    ]


def count_stored_rows(table):
    return table.spark.read.parquet(table.path).count()


@pytest.mark.parametrize("seed", [1, 2])
def test_bar_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, seed
):
    store = BarStore(spark, str(tmp_path))
    batches = split_into_batches(spark, PRICE_BARS, "price_bars", 3, seed)
    for batch in batches:
        store.merge(batch)
    n_stored = count_stored_rows(store.bars)
    store.merge(batches[0])
    assert count_stored_rows(store.bars) == n_stored
    assert_results_equal(
        store.bars.read(), run_sql_definition(awkward_dir, "price_upsert")
    )
    assert_results_equal(
        store.quarantine.read().select("bar_id"),
        [(n,) for n in (410, 411, 412, 413, 414, 420)],
    )


def test_story_merge_recovers_from_failure_between_writes(
    spark, scorer, awkward_dir, tmp_path
):
    first_batch, second_batch = split_into_batches(
        spark, HEADLINES, "headlines", 2, seed=3
    )
    StoryStore(spark, str(tmp_path), scorer).merge(first_batch)
    with stopping_at("stories"):
        StoryStore(spark, str(tmp_path), scorer).merge(second_batch)
    store = StoryStore(spark, str(tmp_path), scorer)
    store.merge(second_batch)
    n_stored = count_stored_rows(store.stories)
    store.merge(first_batch)
    assert count_stored_rows(store.stories) == n_stored
    assert_results_equal(
        store.stories.read().drop("news_date"),
        run_sql_definition(awkward_dir, "news_store_merge"),
    )
    assert_results_equal(
        store.quarantine.read().select("item_id"), [(n,) for n in (11, 12, 31, 32, 49)]
    )


def test_feature_merge_recovers_from_failure_and_is_idempotent(
    spark, scorer, awkward_dir, tmp_path
):
    first_batch, second_batch = zip(
        split_into_batches(spark, PRICE_BARS, "price_bars", 2, seed=4),
        split_into_batches(spark, HEADLINES, "headlines", 2, seed=4),
    )
    store = FeatureStore(spark, str(tmp_path), scorer)
    store.merge(*first_batch)
    initial_df = store.features.read()
    with stopping_at("features"):
        store.merge(*second_batch)
    assert_results_equal(store.features.read(), initial_df)

    store = FeatureStore(spark, str(tmp_path), scorer)
    store.merge(*second_batch)
    n_stored = count_stored_rows(store.features)
    store.merge(*second_batch)
    assert count_stored_rows(store.features) == n_stored
    features_df = store.features.read()
    assert_results_equal(
        features_df.drop("is_new"), run_sql_definition(awkward_dir, "feature_table")
    )
    assert features_df.filter("not is_new").count() == initial_df.count()


def test_single_day_merge_prunes_old_partitions_and_matches_full_rebuild(
    spark, scorer, tmp_path
):
    prices = [100 + 30 * random.Random(n).random() for n in range(220)]
    steady_bars = make_bar_rows("STEADY", prices)
    halted_bars = make_bar_rows("HALTED", prices, 1000)
    historical_bars = steady_bars[:-1] + halted_bars[:160] + halted_bars[210:214]
    latest_bars = [
        steady_bars[-1],
        halted_bars[-1],
        make_bar_rows("NEW", prices, 2000)[-1],
    ]
    store = FeatureStore(spark, str(tmp_path), scorer)
    empty_news_df = make_dataframe(spark, [], "headlines")
    store.merge(make_dataframe(spark, historical_bars, "price_bars"), empty_news_df)

    # Temporarily corrupt the January to April partitions so that the merge fails if it reads them.
    old_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("*/*/*/month=20250[1-4]/*.parquet")
    }
    assert len(old_files) >= 12
    for path in old_files:
        path.write_bytes(b"not Parquet at all")
    store.merge(make_dataframe(spark, latest_bars, "price_bars"), empty_news_df)
    for path, content in old_files.items():
        path.write_bytes(content)

    expected_df = build_features(
        get_latest_bars(
            make_dataframe(spark, historical_bars + latest_bars, "price_bars")
        )
    )
    assert_results_equal(store.features.read().drop("is_new"), expected_df)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = (
            store.series.bars.read_days([day(219)])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "= 202508)" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_upsert_totals_ignores_replayed_batch(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["day"], "day date, n bigint, batch_no bigint", "day"
    )
    first_batch = [(day(0), 1), (day(0), 2)]
    second_batch = [(day(0), 10), (day(50), 20)]
    for batch_no, rows in [(0, first_batch), (1, second_batch), (1, second_batch)]:
        upsert_totals(
            table,
            make_dataframe(spark, rows, "day date, n bigint"),
            batch_no,
            F.sum("n").alias("n"),
        )
    assert_results_equal(table.read(), [(day(0), 13, 1), (day(50), 20, 1)])

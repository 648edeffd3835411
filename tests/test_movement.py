"""Tests that jobs do not shuffle wide rows more often than necessary."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from tests.support import (
    LEXICON,
    assert_results_equal,
    utc_timestamp,
    make_bar_rows,
    configured,
    day,
    make_dataframe,
    stopping_at,
    values,
)
from tickertone.models.refresh import TickerModelStore
from tickertone.models.settings import Boosting
from tickertone.operators.stores import FeatureStore, StoryStore
from tickertone.sources.tables import VersionedTable
from tickertone.sources.text_files import write_text_table

# Synthetic headlines: five distinct stories on each of 60 days.
NEWS = [
    (
        n,
        "AAA",
        "yahoo",
        utc_timestamp(f"{day(n // 5)}"),
        f"good {n}",
        utc_timestamp("2025-09-01"),
    )
    for n in range(300)
]


@contextmanager
def shuffles(spark):
    """Collect the shuffle write record count of each stage in the block, with automatic broadcast joins disabled."""
    sc = spark.sparkContext._jsc.sc()
    record_counts = []

    def get_latest_job_id():
        sc.listenerBus().waitUntilEmpty()
        jobs = sc.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    first_job_id = get_latest_job_id() + 1
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield record_counts
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, get_latest_job_id() + 1),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    record_counts += [
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


def test_forecasts_shuffle_features_once_and_exclude_stale_models(
    spark, features, tmp_path
):
    store = TickerModelStore(
        spark,
        str(tmp_path),
        Boosting(n_trees=2),
        make_dataframe(spark, LEXICON, "lexicon"),
    )
    store.models.fit(features.withColumn("digest", F.xxhash64("ticker")))
    restated_df = features.withColumn(
        "digest", F.xxhash64(F.replace("ticker", F.lit("AAA")))
    )
    with shuffles(spark) as record_counts:
        tickers = [row.ticker for row in store.newest_forecasts(restated_df).collect()]
    assert set(tickers) == set(values(features, "ticker")) - {"AAA"}
    assert sum(count > features.count() / 2 for count in record_counts if count) == 1


def test_new_stories_are_shuffled_only_by_item_and_story_keys(spark, scorer, tmp_path):
    store = StoryStore(spark, str(tmp_path), scorer)
    with shuffles(spark) as record_counts:
        store.merge(make_dataframe(spark, NEWS, "headlines"))
    assert record_counts.count(len(NEWS)) == 2

    duplicate_df = make_dataframe(spark, [(1_000, *NEWS[0][1:])], "headlines")
    with stopping_at("copies"):
        store.merge(duplicate_df)
    store.merge(duplicate_df)
    assert_results_equal(
        store.stories.read().select("item_id", "n_copies"),
        [(n, 1 + (n == 0)) for n in range(len(NEWS))],
    )


def test_upsert_repartitions_only_when_writing_many_months(spark, tmp_path):
    days = [day(31 * n) for n in range(25)]
    table = VersionedTable(spark, str(tmp_path), ["day"], dated_by="day")
    for batch_days, n_shuffled in ((days[:2], 0), (days, len(days))):
        with shuffles(spark) as record_counts:
            table.within(batch_days).upsert(
                make_dataframe(spark, zip(batch_days), "day date")
            )
        assert sum(record_counts) == n_shuffled
    assert_results_equal(table.read(), list(zip(days)))


def test_feature_build_shuffles_stories_once(spark, scorer, tmp_path):
    bars = make_bar_rows("BBB", [1.0 + n % 7 for n in range(77)])
    store = FeatureStore(spark, str(tmp_path), scorer)
    with shuffles(spark) as record_counts:
        store.merge(
            make_dataframe(spark, bars, "price_bars"),
            make_dataframe(spark, NEWS, "headlines"),
        )
    assert record_counts.count(len(NEWS)) == 1
    assert store.features.read().count() == len(bars)


def test_export_of_few_months_avoids_full_shuffle(spark, tmp_path):
    with shuffles(spark) as record_counts:
        write_text_table(
            make_dataframe(spark, NEWS, "headlines").coalesce(2),
            f"{tmp_path}/news",
            "json",
            "published_at",
        )
    assert sum(record_counts) < len(NEWS) / 10
    assert spark.read.json(f"{tmp_path}/news").count() == len(NEWS)

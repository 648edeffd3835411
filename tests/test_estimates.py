"""Compare sketch-based approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    run_sql_definition,
    to_sorted_rows,
    sample_dir,
)
from tickertone import jobs
from tickertone.plans.features.table import QUANTILES
from tickertone.schemas import FEATURES


@pytest.fixture(params=["edge cases", "sf0.1"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "edge cases" else sample_dir(request.param)


def test_approx_story_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for story in run_sql_definition(data_dir, "story_copies").to_pylist():
        provider = story["provider"]
        month = f"{story['news_date']:%Y-%m}"
        levels = {"provider_month": (provider, month), "provider": (provider, "all")}
        for level, group_key in (
            levels | {"month": ("all", month), "total": ("all", "all")}
        ).items():
            groups[level, *group_key].append(
                (story["ticker"], story["published_at"], story["headline"])
            )

    report = to_sorted_rows(jobs.approx_story_counts(spark, data_dir))
    assert sorted(row[:3] for row in report) == sorted(groups)
    for *group_key, n_rows, n_stories, n_tickers in report:
        story_keys = groups[tuple(group_key)]
        assert n_rows == len(story_keys)
        assert n_stories == pytest.approx(len(set(story_keys)), rel=0.05)
        assert n_tickers == pytest.approx(
            len({story[0] for story in story_keys}), rel=0.05
        )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, tmp_path):
    headlines = spark.read.parquet(f"{sample_dir('sf0.1')}/headlines.parquet")
    duplicated_df = (
        headlines.union(headlines)
        .repartition(3)
        .sortWithinPartitions(F.desc("headline"))
    )
    duplicated_df.write.parquet(f"{tmp_path}/headlines.parquet")
    assert_results_equal(
        jobs.approx_story_counts(spark, str(tmp_path)).drop("n_rows"),
        jobs.approx_story_counts(spark, sample_dir("sf0.1")).drop("n_rows"),
    )


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, data_dir):
    features = run_sql_definition(data_dir, "feature_table").to_pandas()
    features_by_month = dict(
        list(
            features.groupby(features.trade_date.map(lambda date: date.replace(day=1)))
        )
    )
    report = to_sorted_rows(jobs.approx_feature_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in report) == sorted(
        (m, name) for m in features_by_month for name in FEATURES
    )
    for month, feature, n_rows, *estimates in report:
        sorted_values = sorted(features_by_month[month][feature])
        assert n_rows == len(sorted_values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
            max_rank = bisect_right(sorted_values, estimate + 1e-9)
            rank_tolerance = 0.001 * n_rows + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * n_rows
                <= max_rank + rank_tolerance
            )


def test_approx_top_cashtags_are_within_tolerance(spark, data_dir):
    mentions = {
        (row["post_id"], row["created_at"].date().replace(day=1), row["symbol"])
        for row in run_sql_definition(data_dir, "cashtag_mentions").to_pylist()
        if row["created_at"] and row["symbol"][:1].isalpha()
    }
    exact_counts = Counter(mention[1:] for mention in mentions)
    monthly_totals = Counter(mention[1] for mention in mentions)
    watchlist_symbols = set(
        run_sql_definition(data_dir, "watched_symbols")["symbol"].to_pylist()
    )

    report = to_sorted_rows(jobs.approx_top_cashtags(spark, data_dir))
    reported_keys = {row[:2] for row in report}
    assert len(reported_keys) == len(report)
    assert reported_keys >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_totals[key[0]]
    }
    for month, symbol, n_mentions, is_watched in report:
        assert exact_counts[month, symbol] >= 0.005 * monthly_totals[month]
        assert n_mentions == pytest.approx(
            exact_counts[month, symbol], abs=0.002 * monthly_totals[month]
        )
        assert is_watched == (symbol in watchlist_symbols)

"""Tests that a forest trained from per-shard histograms matches an exhaustive split search over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.market import BAR_COUNTS
from tickertone import jobs
from tickertone.models import forests
from tickertone.models.groups import to_input_matrix
from tickertone.models.learners import N_BINS, NO_SPLIT
from tickertone.models.settings import ShardedForest
from tickertone.models.shards import Shards

N_ROWS, N_INPUTS = 600, 5
SMALL_FOREST = ShardedForest(n_trees=20, rows_per_shard=200)


@pytest.fixture(scope="module")
def samples(spark):
    return spark.range(N_ROWS).selectExpr(
        "string(id) ticker",
        "date'2025-01-01' trade_date",
        "array(sin(id), cos(3 * id), id % 3, 7, sin(id * id)) inputs",
        "int(sin(id) + cos(3 * id) > cos(id * id)) target",
    )


def weighted_gini_impurity(weights, target):
    return 2 * (weights @ target) * (weights @ (1 - target)) / max(weights.sum(), 1)


def check_trees(settings, sharded, model):
    """Check every split and leaf against the full bootstrap sample and return the impurity reduction per feature."""
    rows = sharded.rows.toArrow().sort_by("shard")
    feature_gains = np.zeros(N_INPUTS)
    target = rows["target"].to_numpy()
    left_masks = to_input_matrix(rows["inputs"]).T[:, None] <= model["cuts"][..., None]
    shard_sizes = list(zip(*np.unique(rows["shard"], return_counts=True)))
    n_leaves = model["leaves"].shape[1]

    def compute_gain(weights, left_mask):
        child_weights = weights * left_mask, weights * ~left_mask
        is_valid_split = min(map(sum, child_weights)) >= settings.min_leaf_rows
        return is_valid_split * (
            weighted_gini_impurity(weights, target)
            - sum(weighted_gini_impurity(child, target) for child in child_weights)
        )

    def check_node(tree_id, node_id, weights, can_split):
        if node_id >= n_leaves:
            assert model["leaves"][
                tree_id, node_id - n_leaves
            ] == weights @ target / max(weights.sum(), 1)
            return
        split = model["splits"][tree_id, node_id]
        level_start = 1 << node_id.bit_length() - 1
        candidate_features = forests.sample_node_features(
            settings, tree_id, level_start, N_INPUTS
        )[node_id - level_start]
        left_mask = np.True_ if split == NO_SPLIT else left_masks[divmod(split, N_BINS)]
        best_gain = can_split * max(
            compute_gain(weights, mask)
            for mask in np.concatenate(left_masks[candidate_features])
        )
        assert len(set(candidate_features)) == 3 and compute_gain(
            weights, left_mask
        ) == approx(best_gain, abs=1e-9)
        feature_gains[split // N_BINS] += best_gain
        check_node(tree_id, 2 * node_id, weights * left_mask, split != NO_SPLIT)
        check_node(tree_id, 2 * node_id + 1, weights * ~left_mask, split != NO_SPLIT)

    for tree_id in range(settings.n_trees):
        weights = np.concatenate(
            [
                forests.bootstrap_counts(settings, tree_id, *shard)
                for shard in shard_sizes
            ]
        )
        assert weights.sum() == len(rows)
        check_node(tree_id, 1, weights, settings.max_depth > 0)
    return feature_gains


@pytest.mark.parametrize(
    ("n_rows", "settings"),
    [
        (N_ROWS, ShardedForest(3, 4, rows_per_shard=100)),
        (N_ROWS, ShardedForest(3, 4, min_leaf_rows=60)),
        (N_ROWS, ShardedForest(2, 0, rows_per_shard=300)),
        (6, ShardedForest(3, 2, rows_per_shard=1)),
        (1, ShardedForest(2, 2)),
    ],
)
def test_every_split_is_optimal_across_all_shards(samples, n_rows, settings):
    sharded = Shards.deal(samples.limit(n_rows), n_rows, settings.rows_per_shard)
    model = forests.fit_sharded_forest(settings, sharded, N_INPUTS)
    assert model["gains"] == approx(check_trees(settings, sharded, model), abs=1e-9)


def test_trees_are_distinct_and_independent_of_task_count(samples, monkeypatch):
    sharded = Shards.deal(samples, N_ROWS, 50)
    settings = ShardedForest(4, 3)
    parallel_model = forests.fit_sharded_forest(settings, sharded, N_INPUTS)
    monkeypatch.setattr(forests, "task_count", lambda _: 1)
    np.testing.assert_equal(
        forests.fit_sharded_forest(settings, sharded, N_INPUTS), parallel_model
    )
    assert len(np.unique(parallel_model["splits"], axis=0)) == 4


def test_missing_input_in_later_shard_raises(samples):
    df = Shards.deal(samples, N_ROWS, 300).rows
    inputs = F.when(
        F.col("shard") == 1, F.array_repeat(F.expr("float('nan')"), N_INPUTS)
    ).otherwise(F.col("inputs"))
    with pytest.raises(Exception, match="no missing inputs"):
        forests.fit_sharded_forest(
            SMALL_FOREST, Shards(df.withColumn("inputs", inputs), 2), N_INPUTS
        )


def test_feature_importance_ranks_sentiment_first(spark, market_dir):
    ranking = (
        jobs.feature_importance(spark, market_dir, SMALL_FOREST)
        .orderBy("place")
        .collect()
    )
    assert [(row.place, row.n_rows) for row in ranking] == [
        (rank, sum(BAR_COUNTS.values())) for rank in range(1, 20)
    ]
    importances = {row.feature: row.importance for row in ranking}
    assert (
        ranking[0].feature == "sentiment_avg"
        and importances["volume"] == 0
        and sum(importances.values()) == approx(1)
    )

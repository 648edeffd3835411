"""Tests that sharded training matches reference implementations and that every shard contributes to the model."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import configured, to_sorted_rows
from tickertone.models import learners, network, shards
from tickertone.models.settings import MODEL_FAMILIES, Boosting, Network
from tickertone.models.shards import Shards, boost_in_rounds, train_network

N_ROWS = 3_000


@pytest.fixture(scope="module")
def samples(spark):
    """Return samples where one ticker has half the rows. The target is a noisy interaction of the first two inputs."""
    return spark.range(N_ROWS).selectExpr(
        "if(id % 2 = 0, 'HOT', string(id)) ticker",
        "date_from_unix_date(int(id)) trade_date",
        "array(sin(id), cos(id * id), sin(3 * id * id), 0d) inputs",
        "int(sin(id) * cos(id * id) > 0.3 * sin(7 * id * id)) target",
    )


def collect_shards(sharded):
    pdf = sharded.rows.toArrow().to_pandas()
    return [
        (np.stack(shard_pdf.inputs), shard_pdf.target.to_numpy())
        for _, shard_pdf in pdf.groupby("shard")
    ]


def log_loss(settings, weights, groups):
    inputs, target = map(np.concatenate, zip(*groups))
    probabilities = learners.probability(settings, weights, inputs)
    return -np.log(np.where(target, probabilities, 1 - probabilities)).mean()


def test_shards_are_balanced_complete_and_independent_of_partitioning(spark, samples):
    sharded = Shards.deal(samples, N_ROWS, 250)
    shard_sizes = to_sorted_rows(
        sharded.rows.groupBy("shard", F.spark_partition_id()).count()
    )
    assert (
        len(shard_sizes) == sharded.count == 12
        and sum(size for *_, size in shard_sizes) == N_ROWS
    )
    assert all(
        shard_id == partition_id and size < 320
        for shard_id, partition_id, size in shard_sizes
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        np.testing.assert_equal(
            collect_shards(Shards.deal(samples.repartition(5), N_ROWS, 250)),
            collect_shards(sharded),
        )


def test_network_averages_shard_states_after_each_epoch(samples):
    settings = Network(lookback=2, epochs=2, first_layer=8, recurrent=True)
    sharded = Shards.deal(samples, N_ROWS, 1_000)
    groups, state = collect_shards(sharded), network.initial_state(settings, 4)
    for epoch in range(settings.epochs):
        shard_states = [
            network.train_epoch(settings, state, *group, epoch, shard_id)
            for shard_id, group in enumerate(groups)
        ]
        state = np.average(
            shard_states, axis=0, weights=[len(target) for _, target in groups]
        ).astype(np.float32)
    assert train_network(settings, sharded, N_ROWS, 4)["layers"] == approx(
        state[0], abs=1e-6
    )


def test_single_shard_boosting_matches_local_fit(samples, monkeypatch):
    monkeypatch.setattr(shards, "TREES_PER_ROUND", 4)
    settings = Boosting(n_trees=10, max_depth=6, feature_share=0.7, max_leaves=9)
    sharded = Shards.deal(samples, N_ROWS, N_ROWS)
    [local_model], sharded_model = learners.fit(
        settings, collect_shards(sharded)
    ), boost_in_rounds(settings, sharded, 4)
    for name in local_model:
        np.testing.assert_allclose(sharded_model[name], local_model[name], atol=1e-12)


def test_multi_shard_boosting_learns_from_all_rows(samples, monkeypatch):
    monkeypatch.setattr(shards, "TREES_PER_ROUND", 20)
    settings = Boosting(n_trees=60, max_depth=4, learning_rate=0.3)
    sharded = Shards.deal(samples, N_ROWS, 375)
    groups = collect_shards(sharded)
    model = boost_in_rounds(settings, sharded, 4)
    single_shard_losses = [
        log_loss(settings, weights, groups)
        for weights in learners.fit(settings, groups)
    ]
    assert len(model["splits"]) == 60 and log_loss(settings, model, groups) < min(
        single_shard_losses
    )

    inputs, target = map(np.concatenate, zip(*groups))
    [leaf_indices] = learners.find_leaf_indices(
        model["splits"][:1], learners.cells_of(inputs, model["cuts"])
    )
    for leaf_index in set(leaf_indices):
        leaf_targets = target[leaf_indices == leaf_index]
        assert model["leaves"][0, leaf_index] == approx(
            0.3 * (leaf_targets - 0.5).sum() / (len(leaf_targets) / 4 + sharded.count)
        )


def test_leaf_wise_boosting_respects_max_leaves_and_min_leaf_size(samples):
    sharded = Shards.deal(samples, N_ROWS, 1_500)
    model = boost_in_rounds(replace(MODEL_FAMILIES["gbt_leaf"], n_trees=20), sharded, 4)
    binned_inputs = learners.cells_of(
        np.concatenate([inputs for inputs, _ in collect_shards(sharded)]), model["cuts"]
    )
    leaf_sizes = [
        np.unique(leaf_indices, return_counts=True)[1]
        for leaf_indices in learners.find_leaf_indices(model["splits"], binned_inputs)
    ]
    assert max(map(len, leaf_sizes)) == 31 and min(map(min, leaf_sizes)) >= 20


def test_missing_inputs_and_oversized_shards_raise(samples):
    sharded = Shards.deal(
        samples.withColumn("inputs", F.array(F.lit(None).cast("double"))),
        N_ROWS,
        N_ROWS,
    )
    with pytest.raises(Exception, match="no missing inputs"):
        train_network(Network(lookback=1), sharded, N_ROWS, 1)
    with pytest.raises(ValueError, match="rows_per_shard must be at most"):
        boost_in_rounds(Boosting(rows_per_shard=10**6), sharded, 1)

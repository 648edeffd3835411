"""Data-parallel training of the two models that MLlib lacks: leaf-limited boosting and a recurrent network.

Samples are hash-partitioned into shards of bounded size. In each round, every shard computes a partial result
from the same model, and Spark sums the results. The number of passes depends on the settings, not the data.
Only the model, whose size is bounded by the settings, is ever collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.models import learners, network
from tickertone.models.groups import SAMPLE_ORDER, to_input_matrix, cast_inputs_to_float
from tickertone.models.learners import Weights
from tickertone.models.settings import Boosting, Network
from tickertone.schemas import BAR_KEY
from tickertone.session import checkpoint_frame, task_count

TREES_PER_ROUND = 50

# Beyond this many tasks per core, each task processes several shards and sums their results locally.
TASKS_PER_CORE = 4
MAX_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class Shards:
    """Samples in ``count`` checkpointed partitions, so losing an executor only reruns the round for its shards."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, samples: DataFrame, n_rows: int, rows_per_shard: int) -> Shards:
        """Hash-partition samples by ticker and date, which avoids ticker skew and is reproducible on any cluster."""
        n_shards = math.ceil(n_rows / rows_per_shard)
        sharded_df = cast_inputs_to_float(samples).withColumn(
            "shard", F.pmod(F.hash(*BAR_KEY), F.lit(n_shards))
        )
        sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
            *SAMPLE_ORDER
        )
        return cls(
            checkpoint_frame(sorted_df.select("shard", "inputs", "target")), n_shards
        )

    def total(
        self,
        shard_fn: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
        *shape: int,
        only: int | None = None,
    ) -> np.ndarray:
        """Sum ``shard_fn(inputs, target, shard)`` over all shards, or over the single shard given by ``only``."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_sums = np.zeros(shape)
            for shard, shard_batches in groupby(
                _split_batches_by_shard(batches),
                lambda batch: batch["shard"][0].as_py(),
            ):
                shard_table = pa.Table.from_batches(shard_batches)
                if np.isnan(inputs := to_input_matrix(shard_table["inputs"])).any():
                    raise ValueError("The samples must have no missing inputs")
                partition_sums += shard_fn(
                    inputs, shard_table["target"].to_numpy(), shard
                )
            nonzero_indices = np.flatnonzero(partition_sums)
            yield pa.record_batch(
                {
                    "slot": nonzero_indices,
                    "amount": partition_sums.take(nonzero_indices),
                }
            )

        n_tasks = max(
            TASKS_PER_CORE * task_count(self.rows.sparkSession),
            math.ceil(self.count / MAX_SHARDS_PER_TASK),
        )
        selected_df = (
            self.rows if only is None else self.rows.filter(F.col("shard") == only)
        )
        partial_sums = selected_df.coalesce(n_tasks).mapInArrow(
            aggregate_partition, "slot long, amount double"
        )
        sums = (
            partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
        )
        totals = np.zeros(shape)
        totals.put(sums["slot"].to_numpy(), sums["amount"].to_numpy())
        return totals


def train_network(
    settings: Network, shards: Shards, n_rows: int, n_inputs: int
) -> Weights:
    """Train on all ``n_rows`` samples in mini-batches with per-epoch parameter averaging (McDonald et al., NAACL 2010).

    Both the weights and Adam's moments are averaged, with each shard weighted by its row count.
    """
    settings = replace(settings, recurrent=settings.recurrent is not False)

    def compute_weighted_state(
        state: np.ndarray,
        epoch: int,
        inputs: np.ndarray,
        target: np.ndarray,
        shard: int,
    ) -> np.ndarray:
        return network.train_epoch(
            settings, state, inputs, target, epoch, shard
        ).astype(float) * len(target)

    state = network.initial_state(settings, n_inputs)
    for epoch in range(settings.epochs):
        state = (
            shards.total(partial(compute_weighted_state, state, epoch), *state.shape)
            / n_rows
        ).astype(np.float32)
    return {"layers": state[0], "recurrent": np.array(settings.recurrent)}


def boost_in_rounds(
    settings: Boosting, shards: Shards, n_inputs: int, cuts: np.ndarray | None = None
) -> Weights:
    """Train a boosted model with two passes per ``TREES_PER_ROUND`` trees, instead of one per tree level.

    Each round's splits come from one shard, selected round-robin, which makes this stochastic gradient boosting
    on a subsample of bounded size. Leaf values are then fitted on all shards, so every row contributes to them.
    The bin edges in ``cuts`` default to those of the first shard.
    """
    if (settings.rows_per_shard or 0) > learners.MAX_SAMPLED_ROWS:
        raise ValueError(
            f"One task chooses the splits, so rows_per_shard must be at most {learners.MAX_SAMPLED_ROWS}"
        )
    if cuts is None:
        cuts = shards.total(
            lambda inputs, *_: learners.bin_features(inputs)[0],
            n_inputs,
            learners.N_BINS - 1,
            only=0,
        )
    empty_trees = np.zeros((0, 1 << settings.max_depth))
    model = {
        "cuts": cuts.astype(np.float32),
        "splits": empty_trees.astype(np.int16),
        "leaves": empty_trees,
    }
    for round_index, first_tree in enumerate(
        range(0, settings.n_trees, TREES_PER_ROUND)
    ):
        numbers = range(first_tree, min(first_tree + TREES_PER_ROUND, settings.n_trees))
        shape = len(numbers), empty_trees.shape[1]
        raw_splits = shards.total(
            partial(_choose_next_splits, settings, model, numbers),
            *shape,
            only=round_index % shards.count,
        )
        splits = raw_splits.astype(np.int16)
        gradients, hessians = shards.total(
            partial(_leaf_gradient_sums, settings, model, splits), 2, *shape
        )
        new_trees = {
            "splits": splits,
            "leaves": learners.compute_leaf_values(
                settings, gradients, hessians, shards.count
            ),
        }
        model = model | {
            name: np.concatenate([model[name], values])
            for name, values in new_trees.items()
        }
    return model


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in pairwise(bounds.tolist()))


def _choose_next_splits(
    settings: Boosting,
    model: Weights,
    numbers: range,
    inputs: np.ndarray,
    target: np.ndarray,
    _: int,
) -> np.ndarray:
    binned_inputs = learners.cells_of(inputs, model["cuts"])
    [trees] = learners.boost(
        settings,
        [(model["cuts"], binned_inputs, target)],
        learners.votes(model, binned_inputs),
        numbers,
    )
    return trees["splits"]


def _leaf_gradient_sums(
    settings: Boosting,
    model: Weights,
    splits: np.ndarray,
    inputs: np.ndarray,
    target: np.ndarray,
    _: int,
) -> np.ndarray:
    """Return one shard's gradient and Hessian sums per leaf, updating margins locally after each new tree."""
    binned_inputs = learners.cells_of(inputs, model["cuts"])
    margin = learners.votes(model, binned_inputs)
    sums = []
    for leaf_indices in learners.find_leaf_indices_bulk(splits, binned_inputs):
        sums.append(
            learners.sum_gradients_and_hessians(
                leaf_indices, target, network.sigmoid(margin), splits.shape[1]
            )
        )
        margin += learners.compute_leaf_values(settings, *sums[-1])[leaf_indices]
    return np.stack(sums, axis=1)

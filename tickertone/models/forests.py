"""Train a single random forest across all shards, with one pass per tree level.

In each pass, every shard builds histograms of its bootstrapped rows by tree, node, candidate feature, bin and target.
These are shuffled by tree and summed to select the splits, so every split and leaf uses data from all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.models import learners
from tickertone.models.groups import to_input_matrix, repartition_by_group
from tickertone.models.learners import N_BINS, NO_SPLIT, Weights
from tickertone.models.settings import Forest
from tickertone.models.shards import MAX_SHARDS_PER_TASK, TASKS_PER_CORE, Shards
from tickertone.session import checkpoint_frame, task_count

BOOTSTRAP_STREAM, FEATURE_STREAM = range(2)


def fit_sharded_forest(settings: Forest, shards: Shards, n_inputs: int) -> Weights:
    """Fit a random forest using bin edges computed from the first shard.

    Histogram counts are integers, so the model is identical on any cluster. The returned ``gains`` are the
    total impurity decrease from each feature's splits, weighted by row count.
    """
    cuts = shards.total(
        lambda inputs, *_: learners.bin_features(inputs)[0],
        n_inputs,
        N_BINS - 1,
        only=0,
    ).astype(np.float32)
    blocks = _build_binned_blocks(shards, cuts)
    splits = np.full((settings.n_trees, 1), NO_SPLIT, np.int16)
    gains = np.zeros(n_inputs)
    for _ in range(max(settings.max_depth, 1)):
        level = _grow_next_level(settings, blocks, splits, n_inputs)
        level_splits = to_input_matrix(level["splits"])
        splits = np.hstack([splits, level_splits])
        gains += np.bincount(
            level_splits.ravel() // N_BINS,
            to_input_matrix(level["gains"]).ravel(),
            n_inputs,
        )
    return {
        "cuts": cuts,
        "splits": splits,
        "leaves": to_input_matrix(level["leaves"]),
        "gains": gains,
    }


def bootstrap_counts(
    settings: Forest, tree: int, shard: int, n_rows: int
) -> np.ndarray:
    """Return how often each row of a shard appears in a tree's bootstrap sample of size ``n_rows``."""
    rng = np.random.default_rng([settings.seed, BOOTSTRAP_STREAM, tree, shard])
    return np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)


def sample_node_features(
    settings: Forest, tree: int, n_nodes: int, n_inputs: int
) -> np.ndarray:
    """Sample the candidate split features for each node in the tree level with ``n_nodes`` nodes."""
    rng = np.random.default_rng([settings.seed, FEATURE_STREAM, tree, n_nodes])
    return np.sort(
        rng.random((n_nodes, n_inputs)).argsort(1)[:, : math.ceil(n_inputs**0.5)]
    )


def _build_binned_blocks(shards: Shards, cuts: np.ndarray) -> DataFrame:
    """Encode each shard as one row whose ``codes`` hold one byte per feature and sample: ``2 * bin + target``."""

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            rows = pa.Table.from_batches(shard_batches)
            if np.isnan(inputs := to_input_matrix(rows["inputs"])).any():
                raise ValueError("The samples must have no missing inputs")
            codes = (
                learners.cells_of(inputs, cuts).T % N_BINS * 2
                + rows["target"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "shard": [rows["shard"][0].as_py()],
                    "codes": [codes.astype(np.uint8).tobytes()],
                }
            )

    n_tasks = max(
        TASKS_PER_CORE * task_count(shards.rows.sparkSession),
        math.ceil(shards.count / MAX_SHARDS_PER_TASK),
    )
    return checkpoint_frame(
        shards.rows.mapInArrow(encode_shard, "shard long, codes binary")
    ).coalesce(n_tasks)


def _grow_next_level(
    settings: Forest, blocks: DataFrame, splits: np.ndarray, n_inputs: int
) -> pa.Table:
    """Compute the ``splits``, ``gains`` and ``leaves`` for the next level of each tree."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_iterators = [
            _iter_shard_histograms(settings, splits, n_inputs, **block)
            for batch in batches
            for block in batch.to_pylist()
        ]
        for tree, histograms in enumerate(zip(*shard_iterators)):
            yield pa.record_batch(
                {"tree": [tree], "counts": [sum(histograms).astype(np.int32).tobytes()]}
            )

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        histograms = (
            np.frombuffer(serialized.as_py(), np.int32).astype(float)
            for batch in batches
            for serialized in batch["counts"]
        )
        tree = key[0].as_py()
        best_splits = _best_splits(
            settings,
            splits[tree],
            sample_node_features(settings, tree, n_nodes, n_inputs),
            sum(histograms),
        )
        yield pa.RecordBatch.from_pylist([{"tree": tree, **best_splits}])

    n_nodes = splits.shape[1]
    histograms_by_tree = repartition_by_group(
        blocks.mapInArrow(build_histograms, "tree long, counts binary"), ["tree"]
    ).groupBy("tree")
    level = histograms_by_tree.applyInArrow(
        select_splits,
        "tree long, splits array<short>, gains array<double>, leaves array<double>",
    )
    return level.toArrow().sort_by("tree")


def _iter_shard_histograms(
    settings: Forest, splits: np.ndarray, n_inputs: int, shard: int, codes: bytes
) -> Iterator[np.ndarray]:
    """Yield one histogram per tree, counting a shard's bootstrapped rows by node, candidate feature and code."""
    columns = np.frombuffer(codes, np.uint8).reshape(n_inputs, -1)
    n_rows = columns.shape[1]
    n_nodes = splits.shape[1]
    bin_indices = columns.T // 2 + np.arange(n_inputs, dtype=np.int16) * N_BINS
    n_slots = n_nodes * 2 * N_BINS
    for tree, leaf_indices in enumerate(
        learners.find_leaf_indices_bulk(splits, bin_indices)
    ):
        sample_counts = bootstrap_counts(settings, tree, shard, n_rows)
        [row_indices] = (sample_counts > 0).nonzero()
        node_indices = leaf_indices[row_indices]
        sample_weights = sample_counts[row_indices].astype(float)
        node_offsets = node_indices.astype(np.min_scalar_type(n_slots)) * (2 * N_BINS)
        slots = np.empty_like(node_indices)
        counts = []
        # All indices are in range; mode="wrap" only avoids NumPy's slower bounds check and a copy.
        for feature_offsets in (
            sample_node_features(settings, tree, n_nodes, n_inputs).T * n_rows
        ):
            np.add(
                feature_offsets.take(node_indices, out=slots, mode="wrap"),
                row_indices,
                out=slots,
            )
            np.add(node_offsets, columns.take(slots, mode="wrap"), out=slots)
            counts.append(
                np.bincount(slots, sample_weights, n_slots).reshape(n_nodes, -1)
            )
        yield np.hstack(counts)


def _best_splits(
    settings: Forest,
    ancestor_splits: np.ndarray,
    candidate_features: np.ndarray,
    counts: np.ndarray,
) -> dict[str, np.ndarray]:
    """Select the split with the largest Gini impurity decrease for each node in a level. Nodes below a leaf are not split."""
    node_indices = np.arange(len(candidate_features))
    left_counts = (
        counts.reshape(*candidate_features.shape, N_BINS, 2)
        .cumsum(2)
        .reshape(len(node_indices), -1, 2)
    )
    n_left = left_counts.sum(2)
    n_pos_left = left_counts[:, :, 1]
    n_right = n_left[:, -1:] - n_left
    n_pos_right = n_pos_left[:, -1:] - n_pos_left
    gain = (
        2
        * (n_pos_left * n_right - n_pos_right * n_left) ** 2
        / np.maximum(n_left * n_right * (n_left + n_right), 1)
    )
    can_split = (
        ancestor_splits[(len(node_indices) + node_indices) // 2, None] != NO_SPLIT
        if len(node_indices) > 1
        else settings.max_depth > 0
    )
    gain *= can_split & (np.minimum(n_left, n_right) >= settings.min_leaf_rows)
    best_indices = np.where(gain.any(1), gain.argmax(1), NO_SPLIT)
    splits = np.where(
        gain.any(1),
        candidate_features[node_indices, best_indices // N_BINS] * N_BINS
        + best_indices % N_BINS,
        NO_SPLIT,
    )
    leaves = np.stack(
        [n_pos_left / np.maximum(n_left, 1), n_pos_right / np.maximum(n_right, 1)],
        axis=2,
    )
    return {
        "splits": splits.astype(np.int16),
        "gains": gain.max(1),
        "leaves": leaves[node_indices, best_indices].ravel(),
    }

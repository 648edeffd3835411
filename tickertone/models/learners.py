"""Lightweight NumPy learners for bounded groups of rows inside a Spark task.

MLlib fits one model at a time with hundreds of cluster-wide passes. That suits a shared model, but
not the thousands of small ones needed for per-ticker training and hyperparameter searches.

Trees encode each value as a bin ID, ``feature * N_BINS + bin``. A tree is stored as its splits, in heap
order with node 1 as the root, and its leaf values. A split is a bin ID; higher bins of that feature go right.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np

from tickertone.models import network
from tickertone.models.settings import Boosting, Forest, Network, ModelSettings

Weights = dict[str, np.ndarray]
Group = tuple[np.ndarray, np.ndarray]

N_BINS = 32
NO_SPLIT = N_BINS - 1
CUMSUM_MATRIX = np.triu(np.ones((N_BINS, N_BINS)))
LEAF_L2_PENALTY = 1.0
# Prevents division by a zero row count, and is too small to change a nonzero count.
COUNT_EPSILON = np.float32(2**-30)
ROWS_PER_BLOCK = 256

# Minimum row count for bitmap-based tree traversal, and the maximum rows per traversal batch.
MIN_BULK_ROWS = 1_000
MAX_BULK_ROWS = 2**14
# Approximate budget of in-memory bitmap words, which limits how many trees are traversed together.
BULK_WORDS = 2**16
BINNING_BATCH_ROWS = 2**13

# NumPy call overhead dominates for small trees, so amortize it over a batch.
TREES_PER_BATCH = 16
# Candidate splits evaluated per block, sized to keep their sums in the CPU cache.
SPLITS_PER_BLOCK = 2**15

# These limits let a row count and a quantized response sum be packed into one double.
MAX_ROWS = 2**18
RESPONSE_QUANTIZATION_STEPS = 2**16
# Hash-sampled groups vary in size, so leave headroom below MAX_ROWS.
MAX_SAMPLED_ROWS = 250_000


def fit(settings: ModelSettings, groups: Sequence[Group]) -> list[Weights]:
    """Fit an independent classifier to each group's inputs and binary target.

    A group with only one class gets a constant model.
    """
    if any(np.isnan(inputs).any() or len(inputs) >= MAX_ROWS for inputs, _ in groups):
        raise ValueError(
            f"A group must have no missing inputs and fewer than {MAX_ROWS} rows"
        )
    has_both_classes = [target.any() and not target.all() for _, target in groups]
    trainable = list(itertools.compress(groups, has_both_classes))
    if isinstance(settings, Boosting):
        fitted = boost(
            settings, [(*bin_features(inputs), target) for inputs, target in trainable]
        )
    else:
        fit_group = _fit_forest if isinstance(settings, Forest) else _fit_network
        fitted = (fit_group(settings, *group) for group in trainable)
    return [
        next(fitted) if is_trainable else {"constant": np.array(float(target.any()))}
        for (_, target), is_trainable in zip(groups, has_both_classes)
    ]


def probability(
    settings: ModelSettings, weights: Weights, inputs: np.ndarray
) -> np.ndarray:
    """Return the positive-class probability for each row of ``inputs``."""
    if "constant" in weights:
        return np.full(len(inputs), weights["constant"])
    if isinstance(settings, Network):
        return network.probability(
            replace(settings, recurrent=bool(weights["recurrent"])),
            weights["layers"],
            inputs,
        )
    total = votes(weights, cells_of(inputs, weights["cuts"]))
    return (
        total / settings.n_trees
        if isinstance(settings, Forest)
        else network.sigmoid(total)
    )


def predict_boosted_probabilities(
    models: Sequence[Weights], inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each model's probabilities for a block of rows. Consecutive models with equal cuts reuse the binning."""
    for _, model_group in itertools.groupby(
        models, lambda weights: weights["cuts"].tobytes()
    ):
        model_group = list(model_group)
        right_bitmaps = _right_branch_bitmaps(cells_of(inputs, model_group[0]["cuts"]))
        yield from (
            network.sigmoid(_sum_votes_bulk(weights, right_bitmaps, len(inputs)))
            for weights in model_group
        )


def votes(weights: Weights, bin_ids: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over all trees."""
    if len(bin_ids) >= MIN_BULK_ROWS:
        blocks = np.array_split(bin_ids, math.ceil(len(bin_ids) / MAX_BULK_ROWS))
        return np.concatenate(
            [
                _sum_votes_bulk(weights, _right_branch_bitmaps(block), len(block))
                for block in blocks
            ]
        )
    blocks = np.array_split(bin_ids, len(bin_ids) // ROWS_PER_BLOCK + 1)
    return np.concatenate(
        [
            weights["leaves"].take(find_leaf_indices(weights["splits"], block)).sum(0)
            for block in blocks
        ]
    )


def find_leaf_indices(splits: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in each tree. Leaves are numbered globally across trees."""
    n_trees, n_leaves = splits.shape
    tree_offsets = np.arange(n_trees)[:, None] * n_leaves
    node = np.ones((n_trees, len(bin_ids)), np.intp)
    for _ in range(n_leaves.bit_length() - 1):
        node = _descend(node, splits.take(tree_offsets + node), bin_ids)
    return tree_offsets + node - n_leaves


def find_leaf_indices_bulk(
    splits: np.ndarray, bin_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows' leaf indices for each tree, numbered within that tree.

    A node's rows are stored as a bitmap, so a split routes a whole machine word of rows at once. The union
    of a level's right-branch bitmaps gives the next bit of the leaf index.
    """
    return _iter_leaf_indices(splits, _right_branch_bitmaps(bin_ids), len(bin_ids))


def _iter_leaf_indices(
    splits: np.ndarray, right_bitmaps: np.ndarray, n_rows: int
) -> Iterator[np.ndarray]:
    n_leaves = splits.shape[1]
    words_per_tree = (
        np.count_nonzero(splits != NO_SPLIT)
        * right_bitmaps.shape[1]
        // max(len(splits), 1)
    )
    batch_size = min(BULK_WORDS // (words_per_tree + 1) + 1, TREES_PER_BATCH)
    for start in range(0, len(splits), batch_size):
        trees = splits[start : start + batch_size]
        tree = np.arange(len(trees))
        node = np.ones(len(trees), np.intp)
        is_active = _find_active_nodes(trees)
        node_bitmaps = ~np.zeros((len(trees), right_bitmaps.shape[1]), np.uint64)
        leaf = np.zeros((len(trees), n_rows), np.min_scalar_type(n_leaves - 1))
        for levels_below in reversed(range(n_leaves.bit_length() - 1)):
            right = right_bitmaps.take(trees[tree, node], axis=0)
            right &= node_bitmaps
            bounds = itertools.pairwise(
                np.searchsorted(tree, np.arange(len(trees) + 1)).tolist()
            )
            level_bits = np.array(
                [np.bitwise_or.reduce(right[first:end]) for first, end in bounds]
            )
            leaf += leaf
            leaf += np.unpackbits(level_bits.view(np.uint8), axis=1, count=n_rows)
            if levels_below:
                parent, side = is_active[
                    tree[:, None], 2 * node[:, None] + (0, 1)
                ].nonzero()
                node_bitmaps = np.concatenate([node_bitmaps ^ right, right]).take(
                    parent + side * len(node), axis=0
                )
                tree, node = tree[parent], 2 * node[parent] + side
        yield from (leaf_indices.astype(np.intp) for leaf_indices in leaf)


def _sum_votes_bulk(
    weights: Weights, right_bitmaps: np.ndarray, n_rows: int
) -> np.ndarray:
    total = np.zeros(n_rows)
    for values, leaf in zip(
        weights["leaves"], _iter_leaf_indices(weights["splits"], right_bitmaps, n_rows)
    ):
        total += values.take(leaf)
    return total


def _right_branch_bitmaps(bin_ids: np.ndarray) -> np.ndarray:
    """Build a bitmap of the rows that go right for each candidate split, packed into 64-bit words."""
    columns = np.pad(
        bin_ids.astype(np.int16), [(0, -len(bin_ids) % 64), (0, 0)]
    ).T.copy()
    splits = np.arange(len(columns) * N_BINS, dtype=np.int16).reshape(-1, N_BINS, 1)
    return np.concatenate(
        [
            np.packbits(column > thresholds, axis=1)
            for column, thresholds in zip(columns, splits)
        ]
    ).view(np.uint64)


def _find_active_nodes(splits: np.ndarray) -> np.ndarray:
    """Flag nodes with a split at or below them, plus each tree's leftmost path so that no level is empty."""
    is_active = np.hstack([splits != NO_SPLIT, np.zeros(splits.shape, bool)])
    is_active[:, splits.shape[1]] = True
    for level in reversed(range(splits.shape[1].bit_length() - 1)):
        children = is_active[:, 2 << level : 4 << level]
        is_active[:, 1 << level : 2 << level] |= children[:, ::2] | children[:, 1::2]
    return is_active


def boost(
    settings: Boosting,
    groups: Sequence[tuple[np.ndarray, ...]],
    margin: np.ndarray | float = 0.0,
    tree_indices: range | None = None,
) -> Iterator[Weights]:
    """Run Friedman's stochastic gradient boosting on each group's ``bin_features`` output and target.

    To resume from earlier trees, pass their ``votes`` as ``margin`` and the new trees' indices as ``tree_indices``.
    """
    cuts, bin_ids, targets = zip(*groups)
    bin_ids = np.concatenate(bin_ids)
    target = np.concatenate(targets)
    group = np.repeat(
        np.arange(len(groups)), [len(group_target) for group_target in targets]
    )
    row_in_group = np.arange(len(group)) - np.searchsorted(group, group)
    needs_leaf_limit = (
        settings.max_leaves
        and row_in_group.max() >= settings.max_leaves * settings.min_leaf_rows
    )
    max_leaves = settings.max_leaves if needs_leaf_limit else None
    trees = []
    bins = (bin_ids % N_BINS).T.astype(np.uint8, order="C")
    for index in tree_indices or range(settings.n_trees):
        rng = np.random.default_rng([settings.seed, index])
        feature_mask = (
            rng.permutation(bin_ids.shape[1])
            < settings.feature_share * bin_ids.shape[1]
        )
        row_mask = rng.random(row_in_group.max() + 1)[row_in_group] < settings.row_share
        probs = network.sigmoid(margin)
        splits, leaf = _grow_trees(
            settings,
            bins,
            row_mask * _pack_row_stats(target - probs),
            group,
            np.flatnonzero(feature_mask),
            max_leaves,
        )
        leaves = compute_leaf_values(
            settings,
            *sum_gradients_and_hessians(
                leaf, row_mask * target, row_mask * probs, splits.size
            ),
        )
        margin = margin + leaves[leaf]
        trees.append((splits, leaves.reshape(splits.shape)))
    splits, leaves = (np.stack(part, axis=1) for part in zip(*trees))
    for index in range(len(groups)):
        yield {"cuts": cuts[index], "splits": splits[index], "leaves": leaves[index]}


def sum_gradients_and_hessians(
    leaf: np.ndarray, target: np.ndarray, probs: np.ndarray, n_leaves: int
) -> list[np.ndarray]:
    """Sum the negative gradients and the Hessians of the log loss for each leaf."""
    return [
        np.bincount(leaf, values, n_leaves)
        for values in (target - probs, probs * (1 - probs))
    ]


def compute_leaf_values(
    settings: Boosting, neg_gradient: np.ndarray, hessian: np.ndarray, n_shards: int = 1
) -> np.ndarray:
    """Compute a damped Newton step per leaf. Sums over several shards give a weighted mean of the per-shard steps."""
    return (
        settings.learning_rate * neg_gradient / (hessian + n_shards * LEAF_L2_PENALTY)
    )


def _fit_forest(settings: Forest, inputs: np.ndarray, target: np.ndarray) -> Weights:
    rng, (n_rows, n_features) = np.random.default_rng(settings.seed), inputs.shape
    (cuts, bin_ids), trees = bin_features(inputs), []
    bins = (bin_ids % N_BINS).T.copy()
    row_stats = _pack_row_stats(target)
    bootstraps = rng.multinomial(n_rows, np.full(n_rows, 1 / n_rows), settings.n_trees)
    for batch in np.array_split(
        bootstraps, math.ceil(settings.n_trees / TREES_PER_BATCH)
    ):
        tree, row = batch.nonzero()
        sample_weight = batch[tree, row]
        splits, leaf = _grow_random_trees(
            settings, bins, row, sample_weight * row_stats[row], tree, rng
        )
        n_positive, leaf_sizes = (
            np.bincount(leaf, counts, splits.size)
            for counts in (sample_weight * target[row], sample_weight)
        )
        trees.append(
            (splits, (n_positive / np.maximum(leaf_sizes, 1)).reshape(splits.shape))
        )
    splits, leaves = map(np.concatenate, zip(*trees))
    return {"cuts": cuts, "splits": splits, "leaves": leaves}


def _pack_row_stats(response: np.ndarray | int) -> np.ndarray:
    """Encode a row as 1 plus its response, scaled and quantized so that sums are exact and round to the row count.

    A single histogram then holds both split statistics: the row count and the response sum.
    """
    return 1 + np.rint(response * RESPONSE_QUANTIZATION_STEPS) / (
        2 * RESPONSE_QUANTIZATION_STEPS * MAX_ROWS
    )


def _grow_trees(
    settings: Boosting,
    bins: np.ndarray,
    row_stats: np.ndarray,
    tree: np.ndarray,
    feature_ids: np.ndarray,
    max_leaves: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a batch of least-squares trees on ``feature_ids``, and return their splits and each row's leaf index.

    ``bins`` has one row per feature. Only the smaller sibling's histogram is built; the other is derived by
    subtraction from the parent. Siblings are skipped if neither has enough rows for two leaves. With ``max_leaves``,
    each level prunes the splits that no longer fit the leaf limit, which gives the same tree as best-first growth.
    """
    n_trees = tree[-1] + 1
    depth = settings.max_depth
    min_split_rows = 2 * settings.min_leaf_rows
    splits = np.full(n_trees << depth, NO_SPLIT)
    gains = np.zeros(2 * n_trees << depth)
    if not len(feature_ids):
        return _group_splits_by_tree(splits, n_trees), tree << depth
    node = n_trees + tree
    frontier = n_trees + np.arange(n_trees)
    row = np.arange(len(tree))
    candidate_splits = (feature_ids[:, None] * N_BINS + np.arange(N_BINS)).ravel()
    columns = bins[feature_ids]
    left = _left_split_stats(columns, row_stats, tree, n_trees)
    for levels_below in reversed(range(depth)):
        best, gain = _best_splits(left, settings.min_leaf_rows)
        splits[frontier], gains[frontier] = (
            np.where(gain > 0, candidate_splits[best], NO_SPLIT),
            gain,
        )
        if max_leaves and np.count_nonzero(gains) >= max_leaves:
            splits[~_select_best_first_splits(gains, n_trees, max_leaves)] = NO_SPLIT
        node = _route_to_children(node, splits, bins, row)
        if not levels_below:
            break
        n_left = np.rint(left[np.arange(len(left)), best])
        n_right = np.rint(left[:, -1]) - n_left
        [parents] = (
            (splits[frontier] != NO_SPLIT)
            & (np.maximum(n_left, n_right) >= min_split_rows)
        ).nonzero()
        if not len(parents):
            break
        smaller_child = (2 * frontier + (n_left > n_right))[parents]
        [splittable] = (
            np.minimum(n_left, n_right)[parents] >= min_split_rows
        ).nonzero()
        rows, slot = _select_node_rows(smaller_child, node, row_stats)
        smaller_stats = _left_split_stats(
            columns.take(rows, axis=1), row_stats.take(rows), slot, len(smaller_child)
        )
        larger_stats = left[parents]
        larger_stats -= smaller_stats
        frontier = np.concatenate([smaller_child[splittable], smaller_child ^ 1])
        left = np.concatenate([smaller_stats[splittable], larger_stats])
    if max_leaves:
        node = n_trees + tree
        for _ in range(depth - levels_below):
            node = _route_to_children(node, splits, bins, row)
    return _group_splits_by_tree(splits, n_trees), (node << levels_below) - len(splits)


def _grow_random_trees(
    settings: Forest,
    bins: np.ndarray,
    row: np.ndarray,
    row_stats: np.ndarray,
    tree: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow trees like ``_grow_trees``, with each ``row`` of ``bins`` in its ``tree``, but sample features per node.

    Histograms are built only for the sampled features, and only in nodes that still contain both classes.
    """
    n_trees = tree[-1] + 1
    n_features = len(bins)
    packed_positive = _pack_row_stats(1)
    splits = np.full(n_trees << settings.max_depth, NO_SPLIT)
    max_features = math.ceil(n_features**0.5)
    node = n_trees + tree
    frontier = n_trees + np.arange(n_trees)
    totals = np.bincount(tree, row_stats)
    for levels_below in reversed(range(settings.max_depth)):
        counts = np.rint(totals)
        [impure] = ((totals != counts) & (totals != counts * packed_positive)).nonzero()
        _, feature_ids = (
            rng.random((len(frontier), n_features))[impure].argsort(1) < max_features
        ).nonzero()
        frontier = frontier[impure]
        feature_ids = feature_ids.reshape(-1, max_features).T
        rows, slot = _select_node_rows(frontier, node, row_stats)
        columns = bins.take(
            (feature_ids * bins.shape[1]).take(slot, axis=1) + row.take(rows)
        )
        left = _left_split_stats(columns, row_stats.take(rows), slot, len(frontier))
        best, gain = _best_splits(left, settings.min_leaf_rows)
        [parents] = gain.nonzero()
        best, frontier = best[parents], frontier[parents]
        splits[frontier] = feature_ids[best // N_BINS, parents] * N_BINS + best % N_BINS
        node = _route_to_children(node, splits, bins, row)
        if not levels_below or not len(parents):
            break
        left_totals = left[parents, best]
        right_totals = left[parents, -1] - left_totals
        smaller_child = 2 * frontier + (left_totals > right_totals)
        frontier = np.concatenate([smaller_child, smaller_child ^ 1])
        totals = np.concatenate(
            [
                np.minimum(left_totals, right_totals),
                np.maximum(left_totals, right_totals),
            ]
        )
    return _group_splits_by_tree(splits, n_trees), (node << levels_below) - len(splits)


def _group_splits_by_tree(splits: np.ndarray, n_trees: int) -> np.ndarray:
    """Rearrange a batch's level-ordered splits into one row per tree."""
    level_offsets = [
        n_trees << level for level in range(int(len(splits) // n_trees).bit_length())
    ]
    levels = [
        splits[start:end].reshape(n_trees, -1)
        for start, end in itertools.pairwise([0, *level_offsets])
    ]
    return np.concatenate(levels, axis=1, dtype=np.int16)


def _route_to_children(
    node: np.ndarray, splits: np.ndarray, bins: np.ndarray, row: np.ndarray
) -> np.ndarray:
    split = splits.take(node)
    return 2 * node + (
        bins.take(split // N_BINS * bins.shape[1] + row) > split & N_BINS - 1
    )


def _select_best_first_splits(
    gains: np.ndarray, n_trees: int, max_leaves: int
) -> np.ndarray:
    """Flag the nodes to split by expanding each tree's highest-gain leaf until the tree has ``max_leaves``."""
    is_split = np.zeros(len(gains) // 2, bool)
    for root in range(n_trees, 2 * n_trees):
        leaves = [(-gains.item(root), root)]
        while len(leaves) < max_leaves and leaves[0][0] < 0:
            node = leaves[0][1]
            is_split[node] = True
            heapq.heapreplace(leaves, (-gains.item(2 * node), 2 * node))
            heapq.heappush(leaves, (-gains.item(2 * node + 1), 2 * node + 1))
    return is_split


def _select_node_rows(
    wanted: np.ndarray, node: np.ndarray, row_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled rows in the ``wanted`` nodes, and the index of each row's node within ``wanted``."""
    slots = np.full(node.max() + 2, -1)
    slots[wanted] = np.arange(len(wanted))
    slot = slots.take(node)
    [rows] = ((slot >= 0) & (row_stats > 0)).nonzero()
    return rows, slot.take(rows)


def _left_split_stats(
    columns: np.ndarray, row_stats: np.ndarray, slot: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum the left child's packed row statistics for each node and candidate split of the binned columns."""
    histograms = np.empty((n_nodes, len(columns), N_BINS))
    offsets = slot * N_BINS
    for index, column in enumerate(columns):
        histograms[:, index] = np.bincount(
            offsets + column, row_stats, n_nodes * N_BINS
        ).reshape(-1, N_BINS)
    return (histograms.reshape(-1, N_BINS) @ CUMSUM_MATRIX).reshape(
        n_nodes, len(columns) * N_BINS
    )


def _best_splits(left: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split index and its gain, which is proportional to the reduction in squared error."""
    best = np.empty(len(left), np.intp)
    best_gain = np.rint(left[:, -1])
    block_size = SPLITS_PER_BLOCK // left.shape[1] + 1
    for block in (
        slice(start, start + block_size) for start in range(0, len(left), block_size)
    ):
        counts = np.rint(left[block])
        n_left = counts.astype(np.float32)
        gain = np.subtract(left[block], counts, out=counts).astype(np.float32)
        n_right = n_left[:, -1:] - n_left
        gain -= n_left * (gain[:, -1:] / np.maximum(n_left[:, -1:], 1))
        gain *= np.minimum(n_left, n_right) >= max(min_rows, 1)
        n_right *= n_left
        n_right += COUNT_EPSILON
        gain *= np.divide(gain, n_right, out=n_right)
        best[block] = gain.argmax(1)
        best_gain[block] *= gain[np.arange(len(gain)), best[block]]
    return best, best_gain


def bin_features(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's quantile cut points and the bin ID of each value."""
    cuts = np.sort(inputs, axis=0)[(np.arange(1, N_BINS) * len(inputs) - 1) // N_BINS].T
    return cuts, cells_of(inputs, cuts)


def cells_of(inputs: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Map each value to a bin ID using its feature's cut points."""
    bin_ids = np.empty((len(inputs), len(cuts)), np.intp)
    max_bin_ids = np.arange(len(cuts)) * N_BINS + np.count_nonzero(
        ~np.isnan(cuts), axis=1
    )
    for start in range(0, len(inputs), BINNING_BATCH_ROWS):
        block = slice(start, start + BINNING_BATCH_ROWS)
        # With so few cut points, comparing against all of them is several times faster than a binary search.
        masks = (
            values <= edges[:, None]
            for edges, values in zip(cuts, inputs[block].T.copy())
        )
        n_above = np.array([mask.view(np.uint8).sum(0, np.uint8) for mask in masks])
        np.subtract(max_bin_ids, n_above.T, out=bin_ids[block])
    return bin_ids


def _descend(node: np.ndarray, split: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    row_offsets = np.arange(0, bin_ids.size, bin_ids.shape[1])
    return 2 * node + (bin_ids.take(row_offsets + split // N_BINS) > split)


def _fit_network(settings: Network, inputs: np.ndarray, target: np.ndarray) -> Weights:
    state = network.initial_state(settings, inputs.shape[1])
    for epoch in range(settings.epochs):
        state = network.train_epoch(settings, state, inputs, target, epoch)
    return {"layers": state[0], "recurrent": np.array(bool(settings.recurrent))}

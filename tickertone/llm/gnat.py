"""Exact nearest-neighbour search using a geometric near-neighbour access tree (Brin, VLDB 1995).

Each node has a few split points, each with a subtree of the entries closest to it. The node stores the distance
range for every pair of split point and subtree. By the triangle inequality, a query's distance to one split
point then bounds its distance to entire subtrees.

Distances are inexact square roots, so their bounds are rounded outwards to integers, and a subtree is pruned only
if it is strictly farther than the current best entry. Candidates are ranked only by exact integer squared distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPLIT_POINTS = 8
# Well above the rounding error of a double-precision square root of any 64-bit integer.
ROOT_SLACK = 1e-3


@dataclass(frozen=True)
class Node:
    """``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to split point j and its subtree."""

    splits: np.ndarray
    children: list[Node | None]
    low: np.ndarray
    high: np.ndarray


class Gnat:
    """Search tree over a non-empty set of integer points. All squared distances must fit in int64."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        # Ties go to the lowest index, so only the first of any duplicate entries needs indexing.
        self.root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )
        self.n_distances = 0

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest entry, breaking ties by lowest index."""
        best_idx = np.zeros(len(queries), np.int64)
        best_sq_dists, radius = np.full((2, len(queries)), np.iinfo(np.int64).max)

        def visit(node: Node, rows: np.ndarray) -> None:
            lower_bounds = np.zeros((len(rows), len(node.splits)), np.int64)
            for i, split in enumerate(node.splits):
                if len(active := np.flatnonzero(lower_bounds[:, i] <= radius[rows])):
                    lower, upper = evaluate_candidate(split, rows[active])
                    new_bounds = np.maximum(
                        node.low[i] - upper[:, None], lower[:, None] - node.high[i]
                    )
                    lower_bounds[active] = np.maximum(lower_bounds[active], new_bounds)
            # Visit the child with the smallest lower bound first, to shrink the query's search radius for the rest.
            first_child = lower_bounds.argmin(1)
            for is_first in (True, False):
                for i, child in enumerate(node.children):
                    should_visit = ((first_child == i) == is_first) & (
                        lower_bounds[:, i] <= radius[rows]
                    )
                    if child and should_visit.any():
                        visit(child, rows[should_visit])

        def evaluate_candidate(
            entry_idx: int, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            self.n_distances += len(rows)
            sq_dists = _squared_distances(queries[rows], self.entries[entry_idx])
            current_best = best_sq_dists[rows]
            lower, upper = _enclosing_roots(sq_dists)
            improved = np.flatnonzero(
                (sq_dists < current_best)
                | (sq_dists == current_best) & (entry_idx < best_idx[rows])
            )
            (
                best_idx[rows[improved]],
                best_sq_dists[rows[improved]],
                radius[rows[improved]],
            ) = (entry_idx, sq_dists[improved], upper[improved])
            return lower, upper

        visit(self.root, np.arange(len(queries)))
        return best_idx, best_sq_dists

    def _build(self, indices: np.ndarray) -> Node:
        """Build a subtree over the given entry indices, choosing split points by farthest-first traversal."""
        points, splits = self.entries[indices], [0]
        sq_dists = _squared_distances(points, points[0])[None]
        while len(splits) < min(SPLIT_POINTS, len(indices)):
            splits.append(sq_dists.min(0).argmax())
            sq_dists = np.vstack(
                [sq_dists, _squared_distances(points, points[splits[-1]])]
            )
        cell_masks = [sq_dists.argmin(0) == i for i in range(len(splits))]
        low, _ = _enclosing_roots(
            np.column_stack([sq_dists[:, mask].min(1) for mask in cell_masks])
        )
        _, high = _enclosing_roots(
            np.column_stack([sq_dists[:, mask].max(1) for mask in cell_masks])
        )
        child_indices = [indices[mask & (sq_dists.min(0) > 0)] for mask in cell_masks]
        return Node(
            indices[splits],
            [self._build(idx) if len(idx) else None for idx in child_indices],
            low,
            high,
        )


def _squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    diffs = points - point
    return np.einsum("ij,ij->i", diffs, diffs)


def _enclosing_roots(sq_dists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return guaranteed integer lower and upper bounds on the exact square roots."""
    roots = np.sqrt(sq_dists)
    return (roots - ROOT_SLACK).astype(np.int64), (roots + ROOT_SLACK).astype(
        np.int64
    ) + 1

"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size are packed into a sequence. A linear program chooses how
often to use each pattern, and an unbounded knapsack over its dual prices finds improving patterns. The
input is a histogram, so the cost depends on the capacity and not on the corpus size.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

MAX_PRICING_ROUNDS = 400
MAX_PRICINGS = 200
RELATIVE_GAP = 5e-4
TOLERANCE = 1e-7


def bucket_lengths(
    histogram: np.ndarray, max_buckets: int = MAX_PRICING_ROUNDS
) -> tuple[np.ndarray, np.ndarray]:
    """Group lengths into at most ``max_buckets`` buckets and return their ascending sizes and item counts.

    Each item's length is rounded up to the longest in its bucket. While there are too many buckets,
    the one that would add the least padding is merged into the next larger one.
    """
    sizes = np.flatnonzero(histogram)
    demand = histogram[sizes]
    while len(sizes) > max_buckets:
        merge_idx = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_idx + 1] += demand[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demand = np.delete(demand, merge_idx)
    return sizes, demand


def solve_cutting_stock(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    max_iterations: int | None = MAX_PRICINGS,
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that satisfy the demand exactly.

    The LP solution is rounded down. Its patterns are then used once more, in descending order of
    fractional part, where the remaining demand allows. Leftover items are packed greedily, largest first.
    """
    if not len(sizes):
        return []
    patterns, amounts = solve_lp_relaxation(sizes, demand, capacity, max_iterations)
    plan, remaining_demand = [], demand.copy()

    def apply_pattern(pattern: np.ndarray, max_count: float) -> None:
        count = int(
            min(
                max_count, (remaining_demand[pattern > 0] // pattern[pattern > 0]).min()
            )
        )
        if count > 0:
            plan.append((pattern, count))
            remaining_demand[:] -= count * pattern

    fractional_parts, integer_parts = np.modf(amounts + TOLERANCE)
    for pattern, count in zip(patterns, integer_parts):
        apply_pattern(pattern, count)
    for idx in np.argsort(-fractional_parts, kind="stable"):
        apply_pattern(patterns[idx], fractional_parts[idx] > 10 * TOLERANCE)
    while remaining_demand.any():
        pattern, remaining_capacity = np.zeros(len(sizes), np.int64), capacity
        for item in np.flatnonzero(remaining_demand)[::-1]:
            pattern[item] = min(
                remaining_demand[item], remaining_capacity // sizes[item]
            )
            remaining_capacity -= pattern[item] * sizes[item]
        apply_pattern(pattern, np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    max_iterations: int | None = MAX_PRICINGS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional amounts that meet the demand with the fewest sequences.

    Uses the revised simplex method and stops once the dual bound proves the solution is within
    ``RELATIVE_GAP`` of the optimum. The solution is feasible at every step, so stopping after
    ``max_iterations`` pricing rounds only costs extra padding; the remaining optimality gap is logged.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    amounts = demand * basis_inv.diagonal()
    duals = basis_inv.sum(axis=0)
    update_buffer = np.empty_like(basis_inv)
    for iteration in itertools.count():
        columns = find_best_patterns(sizes, duals, capacity)
        evaluate_patterns = _make_pattern_evaluator(columns)
        lower_bound = max(
            amounts.sum() / evaluate_patterns(duals).max(), sizes @ demand / capacity
        )
        if amounts.sum() <= lower_bound * (1 + RELATIVE_GAP):
            break
        if iteration == max_iterations:
            gap_pct = 100 * (amounts.sum() / lower_bound - 1)
            log.warning(
                "After %d pricings, the plan may need %.2f%% more sequences than the best",
                iteration,
                gap_pct,
            )
            break
        for _ in range(len(sizes) // 4 + 1):
            gains = evaluate_patterns(duals) - 1
            if gains.max() <= TOLERANCE:
                break
            entering = columns[gains.argmax()]
            direction = basis_inv[:, entering > 0] @ entering[entering > 0]
            candidates = np.flatnonzero(direction > TOLERANCE)
            leaving = candidates[
                np.argmin((amounts[candidates] + TOLERANCE**2) / direction[candidates])
            ]
            step = amounts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            duals = duals - gains.max() * pivot_row
            basis_inv -= np.einsum("i,j->ij", direction, pivot_row, out=update_buffer)
            basis[leaving], amounts[leaving], basis_inv[leaving] = (
                entering,
                step,
                pivot_row,
            )
    return basis, amounts


def find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the knapsack pricing subproblem and return candidate patterns, including the optimal one.

    Sizes are added to the DP table in ascending order of dual price per token, backtracking after each to
    get the best pattern so far. These patterns differ widely, so one table supplies columns for many pivots.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    patterns = []
    for item in np.argsort(duals / sizes, kind="stable"):
        size, value = sizes[item], duals[item]
        # Doubling covers any number of copies. Stop once a multiple is dominated by other sizes.
        while size <= capacity and value > best_value[size]:
            value_with_item = best_value[:-size] + value
            np.putmask(last_item[size:], value_with_item > best_value[size:], item)
            np.maximum(best_value[size:], value_with_item, out=best_value[size:])
            size, value = 2 * size, 2 * value
        pattern = np.zeros(len(sizes), np.int64)
        remaining_capacity = capacity
        while (selected := last_item[remaining_capacity]) >= 0:
            pattern[selected] += 1
            remaining_capacity -= sizes[selected]
        patterns.append(pattern)
    return np.array(patterns)


def _make_pattern_evaluator(patterns: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes each pattern's value from the dual prices as a sparse dot product."""
    pattern_ids, items = np.nonzero(patterns)
    counts = patterns[pattern_ids, items]
    return lambda duals: np.bincount(pattern_ids, counts * duals[items], len(patterns))

"""Measure what each filter removes under every filter ordering, in a single pass over the documents.

Documents are counted per group (``part``) and bitmask of failed filters (``mask``). The documents that pass a set
of filters do not depend on filter order, so a Gray-code traversal visits each subset once, toggling one filter at
a time, and records its survivor counts. Each step of an ordering is the difference between two subsets' counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seven filters already produce 35,280 rows per group.
MAX_FILTERS = 7
STEP_SCHEMA = "filter_order: string, step: int, filter: string, bit: int, before: int"


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_col: Column | str,
    loss_conditions: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return the ``filter`` and its counts per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

    ``fail_conditions`` maps each filter name to the condition under which a document fails it. ``filter_order`` is
    the names joined by ``separator``, and ``part`` is the value of ``group_col``. Within each group, ``kept`` counts
    documents remaining after the step, ``removed`` those it drops, ``redundant`` those that fail its filter but were
    dropped earlier, and ``unique_fails`` those that fail only its filter. Each entry in ``loss_conditions`` adds a
    count of removed documents matching that condition. ``shapley`` sums the filter's removals over all orderings.

    Null conditions are treated as false and null groups as the empty string. Duplicate rows are counted separately,
    and empty input returns no rows. Counts are partially aggregated within each task, so skewed groups are safe.
    """
    loss_conditions, full_mask = loss_conditions or {}, (1 << len(fail_conditions)) - 1
    survivors_df = count_subset_survivors(
        count_by_failure_mask(
            docs,
            list(fail_conditions.values()),
            group_col,
            list(loss_conditions.values()),
        ),
        len(fail_conditions),
    )
    applied_mask = F.col("before")
    filter_bit = F.col("bit")

    def count_removed(subset: Column | int, count_idx: int = 0) -> Column:
        """Count the documents that pass the filters in ``subset`` but fail this step's filter."""
        return (
            F.col("states")[subset][count_idx]
            - F.col("states")[subset + filter_bit][count_idx]
        )

    return survivors_df.select(
        "*", F.inline(_enumerate_steps(list(fail_conditions), separator))
    ).select(
        "part",
        "filter_order",
        "step",
        F.col("states")[applied_mask + filter_bit][0].alias("kept"),
        count_removed(applied_mask).alias("removed"),
        (count_removed(0) - count_removed(applied_mask)).alias("redundant"),
        count_removed(full_mask - filter_bit).alias("unique_fails"),
        *(
            count_removed(applied_mask, count_idx).alias(name)
            for count_idx, name in enumerate(loss_conditions, 1)
        ),
        F.sum(count_removed(applied_mask))
        .over(Window.partitionBy("part", "bit"))
        .alias("shapley"),
        "filter",
    )


def count_by_failure_mask(
    docs: DataFrame,
    fail_conditions: Sequence[Column],
    group_col: Column | str,
    count_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Return ``counts`` per ``part`` and ``mask``: the document total, then one count per ``count_conditions`` entry."""
    if not 0 < len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")
    mask = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(fail_conditions)
    )
    flags_df = docs.select(
        group_col, mask, F.array(F.lit(True), *count_conditions)
    ).toDF("part", "mask", "meets")
    counts = F.array(
        *(F.count_if(F.col("meets")[i]) for i in range(len(count_conditions) + 1))
    )
    return flags_df.groupBy(
        F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"), "mask"
    ).agg(counts.alias("counts"))


def count_subset_survivors(mask_counts_df: DataFrame, n_filters: int) -> DataFrame:
    """Return a ``states`` array per ``part`` with the survivor counts of every filter subset, indexed by bitmask."""

    def count_group_survivors(group: pa.Table) -> pa.Table:
        subset_counts = count_survivors_gray_code(
            group["mask"].to_numpy(), np.array(group["counts"].to_pylist()), n_filters
        )
        return pa.table({"part": group["part"][:1], "states": [subset_counts.tolist()]})

    return mask_counts_df.groupBy("part").applyInArrow(
        count_group_survivors, "part string, states array<array<long>>"
    )


def count_survivors_gray_code(
    masks: np.ndarray, counts: np.ndarray, n_filters: int
) -> np.ndarray:
    """Compute survivor counts for every filter subset incrementally.

    A mask's counts are subtracted when it first fails an active filter and added back once it fails none.
    """
    subset_counts = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    active_failures = np.zeros(len(masks), np.int64)
    subset = 0
    subset_counts[subset] = survivors = counts.sum(0)
    for step in range(1, len(subset_counts)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        fails_filter = masks & toggled_bit > 0
        if subset & toggled_bit:
            survivors -= counts[fails_filter & (active_failures == 0)].sum(0)
            active_failures += fails_filter
        else:
            active_failures -= fails_filter
            survivors += counts[fails_filter & (active_failures == 0)].sum(0)
        subset_counts[subset] = survivors
    return subset_counts


def _enumerate_steps(names: Sequence[str], separator: str) -> Column:
    """List every step of every ordering, with its filter's ``bit`` and the bitmask of filters applied ``before`` it."""
    steps = [
        {
            "filter_order": separator.join(names[i] for i in order),
            "step": position + 1,
            "filter": names[order[position]],
            "bit": 1 << order[position],
            "before": sum(1 << i for i in order[:position]),
        }
        for order in permutations(range(len(names)))
        for position in range(len(names))
    ]
    return F.from_json(F.lit(json.dumps(steps)), f"array<struct<{STEP_SCHEMA}>>")

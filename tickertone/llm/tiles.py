"""Cogroup member and visitor rows by cell, splitting skewed cells into groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickertone.llm.frames import salted_left_join
from tickertone.session import materialize, task_count

MAX_BROADCAST_CELLS = 500_000


def cogroup_by_cell(
    members: DataFrame,
    visitors: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    returns: str,
    max_members: int,
    max_visitors: int,
) -> DataFrame:
    """Apply ``func(members, visitors)`` to cogroups that cover each member-visitor pair in a cell exactly once.

    Both DataFrames need a ``cell`` key and a ``spread`` column that varies within a cell for salting.
    A skewed cell is hash-partitioned into blocks of about ``max_members`` and ``max_visitors`` rows,
    and each pair of blocks (a tile) forms one group. Either side of a tile may be empty. Both
    DataFrames are evaluated twice, so they should be materialized.
    """
    skewed_cells = _find_skewed_cells(members, visitors, max_members, max_visitors)
    can_broadcast = skewed_cells.count() <= MAX_BROADCAST_CELLS
    tile_keys = ["cell", "member_block", "visitor_block"]

    def group_by_tile(df: DataFrame, this_side: str, other_side: str) -> GroupedData:
        if can_broadcast:
            df = df.join(F.broadcast(skewed_cells), "cell", "left")
        else:
            df = salted_left_join(df, skewed_cells, "cell", "spread")
        n_blocks, n_other_blocks = (
            F.greatest(f"{side}_blocks", F.lit(1)) for side in (this_side, other_side)
        )
        df = (
            df.withColumn(f"{this_side}_block", F.pmod(F.xxhash64("spread"), n_blocks))
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), n_other_blocks - 1)),
            )
            .drop("member_blocks", "visitor_blocks", "spread")
        )
        # Both sides may derive from the same table, so re-alias the columns to avoid ambiguous references.
        return (
            df.toDF(*df.columns)
            .repartition(task_count(df.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = group_by_tile(members, "member", "visitor").cogroup(
        group_by_tile(visitors, "visitor", "member")
    )
    return tiles.applyInArrow(func, returns)


def _find_skewed_cells(
    members: DataFrame, visitors: DataFrame, max_members: int, max_visitors: int
) -> DataFrame:
    """Return the cells that need more than one tile, with the block count for each side."""
    is_member = F.col("is_member")
    combined = members.select("cell", F.lit(True).alias("is_member")).unionByName(
        visitors.select("cell", F.lit(False).alias("is_member"))
    )
    block_counts = combined.groupBy("cell").agg(
        F.ceil(F.count_if(is_member) / max_members).alias("member_blocks"),
        F.ceil(F.count_if(~is_member) / max_visitors).alias("visitor_blocks"),
    )
    return materialize(
        block_counts.filter(F.greatest("member_blocks", "visitor_blocks") > 1),
        "crowded-cells",
    )

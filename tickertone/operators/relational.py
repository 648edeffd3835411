"""Aggregation and join helpers that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import task_count

MIN_WINDOW_ROWS = 10_000
MAX_WINDOW_ROWS = 250_000


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order_cols``. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("newest")
    )
    return latest_df.select(*key_cols, "newest.*").select(*df.columns)


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep only rows whose ticker is on the watchlist."""
    return df.join(watchlist.select("ticker"), "ticker", "left_semi")


def repartition_by_ticker(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition ``n_rows`` rows by ticker so that each window task sorts at most about ``MAX_WINDOW_ROWS``.

    Adaptive query execution sizes partitions by shuffle bytes, not by the rows and columns produced downstream,
    and never creates more tasks than the session has shuffle partitions.
    """
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_WINDOW_ROWS + 1
    )
    return df.repartition(
        max(min_partitions, math.ceil(n_rows / MAX_WINDOW_ROWS)), "ticker"
    )


def join_history(
    ranges: DataFrame, history: DataFrame, range_condition: Column
) -> DataFrame:
    """Join each range to its ticker's ``history`` rows that satisfy ``range_condition``.

    ``history`` has a bounded number of rows per ticker, but one ticker may dominate ``ranges``.
    Adaptive query execution would miss that skew because it is in the join's output. The ranges
    are therefore salted, and each ticker's history is replicated only to the salts its ranges use.
    """
    n_tasks = task_count(ranges.sparkSession)
    join_keys = ["ticker", "_salt"]
    salted_df = ranges.withColumn(
        "_salt", F.pmod(F.xxhash64(*ranges.columns), F.lit(n_tasks))
    )
    replicated_df = history.join(salted_df.select(*join_keys).distinct(), "ticker")
    joined_df = salted_df.repartition(n_tasks, *join_keys).join(
        replicated_df.repartition(n_tasks, *join_keys), join_keys
    )
    return joined_df.filter(range_condition).drop("_salt")


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``skewed_df`` to a lookup table with few rows per ``join_key``, salting hot keys.

    Adaptive query execution cannot split a hot key when the other side is already partitioned by it. Keys are therefore
    counted first, which evaluates ``skewed_df`` once more, and each gets one salt per task's worth of rows.
    There are always fewer hot keys than tasks, which bounds the broadcast size. A row's salt comes from
    its partition ID, so even identical rows are spread across tasks.
    """
    spark = skewed_df.sparkSession
    key_hash = F.xxhash64(join_key)
    key_counts = skewed_df.groupBy(key_hash.alias("_code")).count()
    salts_per_key = F.ceil(
        F.col("count") / key_counts.agg(F.sum("count")).scalar() * task_count(spark)
    )
    hot_keys = spark.createDataFrame(
        key_counts.select("_code", salts_per_key.alias("_salts"))
        .filter("_salts > 1")
        .toArrow()
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = df.withColumn("_code", key_hash).join(
            F.broadcast(hot_keys), "_code", "left"
        )
        return annotated_df.withColumn("_salt", salt).drop("_code", "_salts")

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        add_salt(skewed_df, F.spark_partition_id() % n_salts)
        .join(replicated_df, [join_key, "_salt"], how)
        .drop("_salt")
    )


def collect_distinct_dates(df: DataFrame, date_col: str = "trade_date") -> list[date]:
    """Collect a column's distinct dates, sorted. The result is bounded by the date range, not the data volume."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())

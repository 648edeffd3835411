"""Column and join helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import materialize, task_count

SALTS_PER_TASK = 8
MAX_HOT_KEYS = 1000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null join key that identifies a row by its id and text hash."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in [0, 1) that is deterministic across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per ``join_key``, using salting to handle key skew in ``df``.

    The salt is derived from ``salt_by``. Each lookup row is replicated only to the salts that occur
    with its key, so rare keys add no overhead. ``df`` is evaluated twice.
    """
    n_salts = SALTS_PER_TASK * task_count(df.sparkSession)
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    replicated_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, salt_col], "left").drop(salt_col)


def materialize_with_row_id(df: DataFrame, row_id_col: str, name: str) -> DataFrame:
    """Materialize ``df`` with a row id that is unique even for duplicate rows and stable across reads."""
    return materialize(df.withColumn(row_id_col, F.monotonically_increasing_id()), name)


def find_hot_keys(df: DataFrame, key: Column | str) -> list[int]:
    """Return the sorted 64-bit keys whose row count exceeds both ``MAX_HOT_KEYS`` and ``total / MAX_HOT_KEYS``."""
    counts_df = df.select(key).toDF("code").groupBy("code").count()
    hot_keys_df = counts_df.filter(
        F.col("count") > max(MAX_HOT_KEYS, df.count() // MAX_HOT_KEYS)
    )
    return sorted(row.code for row in hot_keys_df.collect())


def materialize_with_shuffle_cleanup(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files without waiting for garbage collection.

    This is safe because retries read the materialized table.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def aggregate_to_array(
    df: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-shape integer array; ``accumulate(totals, batch)`` adds each batch in place."""

    def aggregate_partition(batches):
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(totals, batch)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"slot": indices, "amount": totals.ravel()[indices]})

    partial_sums_df = df.mapInArrow(aggregate_partition, "slot long, amount long")
    sums = (
        partial_sums_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(sums["slot"].to_numpy(), sums["amount"].to_numpy())
    return totals

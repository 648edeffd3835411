"""Track the provenance of stored results and detect when they are stale.

Large tables are fingerprinted by file path, size and modification time, without reading any rows. Small
tables, and rows that a job reads anyway, are fingerprinted by their content.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.sources import files
from tickertone.sources.landing import find_table_location

log = logging.getLogger(__name__)

# Session setting that downgrades a ``StaleError`` to a warning.
ALLOW_STALE_SETTING = "spark.tickertone.allowStale"
PROVENANCE_FILE = "_built_from"


class StaleError(RuntimeError):
    """A stored table or model no longer matches the current inputs or settings."""


def raise_or_warn_stale(spark: SparkSession, message: str) -> None:
    """Raise a ``StaleError``, or log a warning if the session allows stale results."""
    if spark.conf.get(ALLOW_STALE_SETTING, "false").lower() != "true":
        raise StaleError(
            f"{message}. Build it again, or set {ALLOW_STALE_SETTING} to use it as it is."
        )
    log.warning(message)


def combine_hashes(hashes: Column | str) -> Column:
    """Aggregate the ``hashes`` of distinct rows into one order-independent fingerprint."""
    return F.concat_ws(":", F.count("*"), F.hex(F.bit_xor(hashes)))


def content_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of all values in ``df``, whose rows must be distinct."""
    return df.agg(combine_hashes(F.xxhash64(*df.columns))).first()[0]


def file_fingerprints(
    spark: SparkSession, paths: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Return a file metadata fingerprint for each named path, or None for paths without data files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_hash = F.xxhash64("path", "length", "modificationTime").alias("hash")
    listings = [
        reader.load(path).select(F.lit(name).alias("name"), file_hash)
        for name, path in paths.items()
        if path
    ]
    fingerprints = (
        reduce(DataFrame.union, listings)
        .groupBy("name")
        .agg(combine_hashes("hash"))
        .collect()
        if listings
        else []
    )
    return dict.fromkeys(paths) | dict(fingerprints)


def snapshot_landed_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict:
    """Snapshot the tables' current fingerprints. Call this before reading them so that no change is missed."""
    qualified_dir = files.qualify_path(spark, data_dir)
    fingerprints = file_fingerprints(
        spark, {name: find_table_location(spark, qualified_dir, name) for name in names}
    )
    return {"data_dir": qualified_dir, "tables": fingerprints}


def find_changed_tables(spark: SparkSession, snapshot: Mapping) -> list[str]:
    """Return the tables changed since a ``snapshot_landed_tables`` snapshot, or ``[]`` if none remain to compare."""
    current = snapshot_landed_tables(spark, snapshot["data_dir"], snapshot["tables"])[
        "tables"
    ]
    return (
        [name for name in current if current[name] != snapshot["tables"][name]]
        if any(current.values())
        else []
    )


def get_or_build_version(
    spark: SparkSession,
    base_dir: str,
    provenance: Mapping,
    write: Callable[[str], None],
) -> str:
    """Return the latest version path in ``base_dir`` if its ``provenance`` matches, else build one with ``write``."""
    serialized = json.dumps(provenance, sort_keys=True)
    version_path = files.latest_version_path(spark, base_dir)
    metadata_path = f"{version_path}/{PROVENANCE_FILE}.json"
    if not (
        version_path
        and files.exists(spark, metadata_path)
        and files.read_text(spark, metadata_path) == serialized
    ):
        version_path = files.next_version_path(spark, base_dir)
        write(version_path)
        files.write_text(spark, f"{version_path}/{PROVENANCE_FILE}.json", serialized)
    return version_path


def pin_provenance(spark: SparkSession, base_dir: str, **provenance: object) -> None:
    """Record the ``provenance`` of a directory's tables on first use, and raise or warn if a value later differs."""
    for name, value in provenance.items():
        metadata_path = f"{base_dir}/{PROVENANCE_FILE}/{name}.json"
        serialized = json.dumps(value, sort_keys=True, default=str)
        if not files.exists(spark, metadata_path):
            files.write_text(spark, metadata_path, serialized)
        elif files.read_text(spark, metadata_path) != serialized:
            raise_or_warn_stale(
                spark, f"What is stored in {base_dir} was built before {name} changed"
            )

"""Versioned, keyed Parquet tables with atomic writes."""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.sources import files

# Placeholder partition for tables without a date column.
UNDATED_PARTITION = 0

# Maximum number of month partitions a task may write to. Data spanning more months is shuffled by month first.
MAX_MONTHS_PER_TASK = 24


@dataclass
class VersionedTable:
    """A table with one row per ``key``, stored as a sequence of versioned Parquet directories.

    Each write goes to a new ``version=N`` directory and is committed once Spark writes its
    ``_SUCCESS`` marker. Writes are therefore atomic and incremental, and never invalidate files that
    readers are using. Nothing is overwritten or deleted; versions before the latest ``change=replace``
    are ignored. Only one job may write to a table at a time.

    ``schema`` is enforced on write and allows reading a table before its first write. If ``dated_by``
    names a date column, which the key must determine, the table is partitioned by month and sorted by that
    date. Date-based reads then prune partitions, and each month is compacted independently. The column
    names ``version``, ``change`` and ``month`` are reserved. An optional ``note`` is stored with each write.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType | str | None = None
    dated_by: str | None = None
    compact_after: int = 32
    note: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self._finished: dict[str, list[int]] = {}
        self._gathers_months = True

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._finished_versions())

    def stored_note(self) -> str | None:
        """Return the note stored with the latest committed version, if any."""
        note_paths = [
            f"{self.path}/{version.split('/')[0]}/_note"
            for version in self._finished_versions()
        ]
        return (
            files.read_text(self.spark, note_paths[-1])
            if note_paths and files.exists(self.spark, note_paths[-1])
            else None
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan."""
        return self._read(F.lit(True))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Return the current rows for the given dates."""
        days = list(days)
        df = self._read(
            F.col("month").isin(sorted({100 * day.year + day.month for day in days}))
        )
        # Build a single SQL expression, since ``isin`` would make several JVM calls per date.
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return df.filter(f"`{self.dated_by}` IN ({date_literals})" if days else "false")

    def read_since(self, start_date: date) -> DataFrame:
        """Return the current rows dated on or after ``start_date``."""
        df = self._read(F.col("month") >= 100 * start_date.year + start_date.month)
        return df.filter(F.col(self.dated_by) >= start_date)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns must be a subset of the key.

        Versions without a match are scanned for those columns only, regardless of the table's width.
        """
        versions = sorted(set().union(*self._live_versions().values()))
        version_numbers = set(map(files.version_number, versions[-1:]))
        if len(versions) > 1:
            earlier_matches = self._scan(versions[:-1]).join(
                keys_df, keys_df.columns, "left_semi"
            )
            version_numbers |= {
                row.version
                for row in earlier_matches.select("version").distinct().collect()
            }
        df = self._read(F.lit(True), version_numbers)
        return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        return df.join(self.read().select(*self.key), list(self.key), "left_anti")

    def within(self, days: Iterable[date]) -> VersionedTable:
        """Return a handle for writing only these dates, which skips the shuffle if they span few months."""
        table = copy.copy(self)
        table._gathers_months = (
            len({(day.year, day.month) for day in days}) > MAX_MONTHS_PER_TASK
        )
        return table

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read them back."""
        self._write(df, "replace")
        return self.read()

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must have one row per key."""
        self._write(df, "upsert")

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new, which avoids deduplication on read."""
        self._write(df, "append")

    def insert(self, df: DataFrame) -> None:
        """Insert only rows with new keys, so that reruns are idempotent."""
        self.append(self.unknown(df).select(*df.columns))

    def _read(
        self, partition_filter: Column, version_numbers: Container[int] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``partition_filter``, optionally limited to ``version_numbers``."""
        versions_by_month = {
            month: selected_versions
            for month, month_versions in self._live_versions().items()
            if (
                selected_versions := [
                    version
                    for version in month_versions
                    if version_numbers is None
                    or files.version_number(version) in version_numbers
                ]
            )
        }
        versions = sorted(set().union(*versions_by_month.values()))
        if not versions:
            return self._empty()
        df = self._scan(versions).filter(partition_filter)
        if compacted := {
            month: month_versions[0]
            for month, month_versions in versions_by_month.items()
            if month_versions[0].endswith("compact")
        }:
            version_numbers = list(map(files.version_number, compacted.values()))
            min_live_version = F.try_element_at(
                F.map_from_arrays(F.lit(list(compacted)), F.lit(version_numbers)),
                "month",
            )
            df = df.filter(F.col("version") >= F.coalesce(min_live_version, F.lit(0)))
        if any(
            version.endswith("upsert")
            for month_versions in versions_by_month.values()
            for version in month_versions[1:]
        ):
            latest_first = Window.partitionBy(*self.key).orderBy(F.desc("version"))
            df = df.withColumn("_age", F.row_number().over(latest_first)).filter(
                "_age = 1"
            )
        return df.drop("version", "change", "month", "_age")

    def _scan(self, versions: Iterable[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{version}" for version in versions])

    def _write(self, df: DataFrame, change_type: str) -> None:
        self.schema = self.schema or df.schema.toNullable()
        df = df.select(*self.schema.names).to(self.schema.toNullable())
        writer = df.write
        if self.dated_by:
            df = df.withColumn(
                "month", 100 * F.year(self.dated_by) + F.month(self.dated_by)
            )
            # Rebalance so that tasks do not each write a small file to every month. Skewed months are split.
            df = (
                df.hint("rebalance", "month")
                if self._gathers_months and change_type != "compact"
                else df
            )
            writer = df.sortWithinPartitions("month", self.dated_by).write.partitionBy(
                "month"
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        version_path = self._next_version()
        if self.note:
            files.write_text(self.spark, f"{version_path}/_note", self.note)
        writer.parquet(f"{version_path}/change={change_type}")
        self._compact(
            [
                month
                for month, month_versions in self._live_versions().items()
                if len(month_versions) > self.compact_after
            ]
        )

    def _compact(self, months: list[int]) -> None:
        """Compact each of the given months into a single version."""
        if months and self.dated_by:
            df = self._read(F.col("month").isin(months))
            self._write(df.repartitionByRange(self.dated_by, *self.key), "compact")
        elif months:
            self.replace(self.read().repartitionByRange(*self.key))

    def _finished_versions(self) -> dict[str, list[int]]:
        """Map committed versions to their month partitions, oldest first, starting at the latest replace.

        Committed versions are immutable, so the listing is cached and later calls check only for newer versions.
        """
        committed = dict(self._finished)
        for pattern in self._later_versions() if committed else ["version=*"]:
            markers = files.find(self.spark, self.path, f"{pattern}/change=*/_SUCCESS")
            committed |= {marker.removesuffix("/_SUCCESS"): [] for marker in markers}
            for partition_dir in files.find(
                self.spark, self.path, f"{pattern}/change=*/month=*"
            ):
                version, month = partition_dir.split("/month=")
                committed.get(version, []).append(int(month))
        latest_replace = max(
            (version for version in committed if version.endswith("replace")),
            default="",
        )
        self._finished = {
            version: months
            for version, months in committed.items()
            if version >= latest_replace
        }
        return self._finished

    def _later_versions(self) -> list[str]:
        """List the version directories, committed or not, that follow the last known committed version."""
        names = map(
            files.version_name, count(files.version_number(max(self._finished)) + 1)
        )
        return list(
            takewhile(
                lambda name: files.exists(self.spark, f"{self.path}/{name}"), names
            )
        )

    def _next_version(self) -> str:
        if not self._finished:
            return files.next_version_path(self.spark, self.path)
        latest_version = max([*self._finished, *self._later_versions()])
        return f"{self.path}/{files.version_name(files.version_number(latest_version) + 1)}"

    def _live_versions(self) -> dict[int, list[str]]:
        """Map each month (e.g. 202501) to the versions that contain its rows, oldest first."""
        committed = self._finished_versions()
        versions_by_month = defaultdict(list)
        if committed and not (self.dated_by or any(committed.values())):
            return {UNDATED_PARTITION: list(committed)}
        for version, months in committed.items():
            for month in months:
                versions_by_month[month] = (
                    [version]
                    if version.endswith("compact")
                    else [*versions_by_month[month], version]
                )
        return versions_by_month

    def _empty(self) -> DataFrame:
        if not self.schema:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*columns).limit(0)

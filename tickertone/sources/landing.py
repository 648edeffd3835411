"""Read the landed input tables with their declared schemas, in batch or streaming mode.

A data directory holds ``<table>.parquet``, ``<table>.csv`` or ``<table>.json`` for each table, as a single file or
a directory of files. If none exists, batch jobs fall back to a table of the same name that another job has stored
in the data directory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickertone.schemas import LANDED_SCHEMAS, require_columns
from tickertone.sources import files
from tickertone.sources.tables import VersionedTable
from tickertone.sources.text_files import (
    TEXT_FORMATS,
    read_text_table,
    infer_text_columns,
)

FORMATS = ("parquet", *TEXT_FORMATS)
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest one, which would often skip backfills.
UNLIMITED_FILE_AGE = "1000000d"


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a landed table."""
    return f"{data_dir}/{name}.{file_format}"


def detect_landed_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the first format in ``FORMATS`` in which the landed table exists, or None."""
    return next(
        (
            fmt
            for fmt in FORMATS
            if files.exists(spark, table_path(data_dir, name, fmt))
        ),
        None,
    )


def find_table_location(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the file or directory that ``read_table`` would read, or None if the table does not exist."""
    if file_format := detect_landed_format(spark, data_dir, name):
        return table_path(data_dir, name, file_format)
    stored_table = get_stored_input_table(spark, data_dir, name)
    return stored_table.path if stored_table.exists() else None


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists, either as landed files or as a stored table."""
    return find_table_location(spark, data_dir, name) is not None


def get_stored_input_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    """Return the job-written table that other jobs can read in place of a landed one, keyed by its first column."""
    return VersionedTable(spark, f"{data_dir}/{name}", LANDED_SCHEMAS[name].split()[:1])


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a landed table.

    Columns missing from the files are read as null; a missing ``required`` column raises ``ValueError``.
    """
    file_format = detect_landed_format(spark, data_dir, name)
    stored_table = get_stored_input_table(spark, data_dir, name)
    if not file_format and stored_table.exists():
        return stored_table.read().to(StructType.fromDDL(LANDED_SCHEMAS[name]))
    file_format = file_format or "parquet"
    path = table_path(data_dir, name, file_format)
    if required:
        is_text = file_format in TEXT_FORMATS
        file_columns = (
            infer_text_columns(spark, path, file_format)
            if is_text
            else spark.read.parquet(path).columns
        )
        require_columns(file_columns or required, required, name)
    return _load(spark, spark.read, path, file_format, name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    n_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a landed table as a stream that processes its backlog in about ``n_batches`` micro-batches.

    A directory is streamed in place, so files that land later are picked up as well. A single file cannot
    span micro-batches, so it is split into an inbox under ``work_dir``, and copied again if it changes.
    """
    file_format = detect_landed_format(spark, data_dir, name) or "parquet"
    path = table_path(data_dir, name, file_format)
    if not files.is_folder(spark, path):
        inbox_dir = f"{work_dir}/inbox/{name}"
        _copy_to_inbox(
            read_table(spark, data_dir, name),
            files.get_modification_time(spark, path),
            inbox_dir,
            n_batches,
        )
        path, file_format = inbox_dir, "parquet"
    n_files = len(_load(spark, spark.read, path, file_format, name).inputFiles())
    files_per_batch = min(
        math.ceil(n_files / n_batches) or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return _load(spark, reader, path, file_format, name)


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    name: str,
) -> DataFrame:
    if file_format in TEXT_FORMATS:
        return read_text_table(spark, path, file_format, LANDED_SCHEMAS[name], reader)
    return reader.schema(LANDED_SCHEMAS[name]).parquet(path)


def _copy_to_inbox(
    source_df: DataFrame, modified_at: int, inbox_dir: str, n_files: int
) -> None:
    """Copy rows to the inbox unchanged. Retrying an interrupted copy may write duplicates, which all jobs tolerate."""
    spark = source_df.sparkSession
    marker_path = f"{inbox_dir}/_delivered-{modified_at}"
    if not files.exists(spark, marker_path):
        rows_per_file = math.ceil(source_df.count() / n_files)
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            inbox_dir, mode="append"
        )
        files.write_text(spark, marker_path, "")

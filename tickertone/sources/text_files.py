"""Read and write tables as CSV or JSON Lines files with lossless round trips.

CSV follows RFC 4180: files have a header, and quoted fields may contain line breaks and doubled quotes. CSV files
are therefore not splittable, so large tables should use many files. Timestamps without an offset are UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickertone.session import materialize
from tickertone.sources.tables import MAX_MONTHS_PER_TASK

TEXT_FORMATS = ("csv", "json")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without ``charToEscapeQuoteEscaping``, the CSV parser drops NUL characters from quoted fields.
READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "charToEscapeQuoteEscaping": '"',
    },
    "json": {},
}
WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "quoteAll": True, "lineSep": "\n"},
    "json": {"ignoreNullFields": False},
}
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV does not distinguish empty strings from nulls. These columns are never null.
NON_NULL_COLUMNS = ("ticker", "provider", "model_type", "token")

# Number of lines sampled to infer column names, since JSON has no header.
JSON_SCHEMA_SAMPLE_LINES = 1_000


def write_text_table(
    df: DataFrame, path: str, file_format: str, date_column: str
) -> None:
    """Write ``df`` to a new directory, partitioned by the month of ``date_column``.

    Counting the distinct months costs an extra scan of that column, but avoids a shuffle when there are few.
    """
    with_month = df.withColumn(
        "month", 100 * F.year(date_column) + F.month(date_column)
    )
    if with_month.select("month").distinct().count() > MAX_MONTHS_PER_TASK:
        with_month = with_month.hint("rebalance", "month")
    writer = (
        with_month.write.partitionBy("month")
        .format(file_format)
        .options(**WRITE_OPTIONS[file_format])
    )
    writer.options(timeZone="UTC", timestampFormat=MICROSECOND_TIMESTAMP_FORMAT).save(
        path
    )


def infer_text_columns(spark: SparkSession, path: str, file_format: str) -> list[str]:
    """Return the column names in the files, or an empty list if there is no record to infer them from."""
    if file_format == "csv":
        return _read_csv_header(spark, path).names
    sample_rows = (
        spark.read.text(path)
        .select(F.json_object_keys("value"))
        .take(JSON_SCHEMA_SAMPLE_LINES)
    )
    return sorted({key for [row_keys] in sample_rows for key in row_keys or []})


def read_text_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read files with a declared schema, in batch or with a streaming ``reader``. Fail on malformed records.

    Columns are matched by name. Those missing from the files are null, and those not in the schema are dropped.
    """
    declared_schema = StructType.fromDDL(schema)
    strict_reader = (reader or spark.read).option("mode", "FAILFAST")
    return _load(spark, strict_reader, path, file_format, declared_schema).select(
        *declared_schema.names
    )


def read_text_table_with_rejects(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    required_columns: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse the files once and return the valid rows, plus the ``file`` and ``raw`` text of rejected records.

    A record is rejected if it does not match the schema or has a null in ``required_columns``. In CSV, an unclosed
    quote also consumes the next record. If the files are partitioned by month, partitions outside the range from
    ``start`` to ``end`` are pruned.
    """
    declared_schema = StructType.fromDDL(schema)
    permissive_reader = spark.read.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord="_raw"
    )
    df = _load(spark, permissive_reader, path, file_format, declared_schema, "_raw")
    if start and ("month", "int") in df.dtypes:
        df = df.filter(F.col("month") >= 100 * start.year + start.month)
    if end and ("month", "int") in df.dtypes:
        df = df.filter(F.col("month") <= 100 * end.year + end.month)
    incomplete_json = F.when(
        F.array_contains(F.array(*map(F.isnull, required_columns)), True),
        F.to_json(F.struct(*declared_schema.names)),
    )
    parsed = materialize(
        df.select(
            *declared_schema.names,
            F.coalesce("_raw", incomplete_json).alias("raw"),
            F.input_file_name().alias("file"),
        ),
        "parsed",
    )
    return parsed.filter("raw is null").drop("raw", "file"), parsed.filter(
        "raw is not null"
    ).select("file", "raw")


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    file_format: str,
    declared_schema: StructType,
    corrupt_record_column: str | None = None,
) -> DataFrame:
    """Load the files, reordering the schema to match any CSV header, since Spark maps CSV columns by position."""
    header = _read_csv_header(spark, path) if file_format == "csv" else []
    fields_by_name = {field.name: field for field in declared_schema}
    schema = StructType(
        [fields_by_name.get(field.name, field) for field in header or declared_schema]
    )
    reader = reader.format(file_format).schema(
        schema.add(corrupt_record_column, "string") if corrupt_record_column else schema
    )
    df = reader.options(timeZone="UTC", **READ_OPTIONS[file_format]).load(path)
    if header:
        df = df.fillna("", [name for name in NON_NULL_COLUMNS if name in header.names])
    missing_fields = [
        field for field in declared_schema if field.name not in df.columns
    ]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def _read_csv_header(spark: SparkSession, path: str) -> StructType:
    try:
        return spark.read.options(**READ_OPTIONS["csv"]).csv(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()

"""Helpers for building small landing tables and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.definitions import load_definition
from tickertone.schemas import LANDED_SCHEMAS
from tickertone.sources.tables import VersionedTable

TOLERANCE = 1e-9

LEXICON = [
    ("good", "valence", 2.0),
    ("bad", "valence", -2.5),
    ("poor", "valence", -2.0),
    ("éclat", "valence", 1.75),
    ("write-off", "valence", -1.5),
    ("unused", "valence", 1.0),
    ("very", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", -0.74),
    ("never", "negator", -0.74),
    ("without", "negator", -0.74),
    ("don't", "negator", -0.74),
]


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2025."""
    return date(2025, 1, 1) + timedelta(days=offset)


def make_arrow_table(rows: Iterable[tuple], ddl_or_table: str) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(LANDED_SCHEMAS.get(ddl_or_table, ddl_or_table))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl_or_table: str
) -> DataFrame:
    """Create a DataFrame using a DDL schema string or the schema of the named landing table."""
    return spark.createDataFrame(make_arrow_table(rows, ddl_or_table))


def write_landing_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all landing tables to ``data_dir``; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in LANDED_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_file(
    data_dir: Path, table: str, file_stem: str, rows: Iterable[tuple], days_old: int = 0
) -> None:
    """Add one Parquet file to a landing table stored as a directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table), table_dir / f"{file_stem}.parquet")
    os.utime(table_dir / f"{file_stem}.parquet", (time.time() - days_old * 86_400,) * 2)


def make_bar_rows(
    ticker: str, prices: Sequence[float], first_id: int = 0
) -> list[tuple]:
    """Build ``price_bars`` rows for consecutive days."""
    fetched_at = utc_timestamp("2026-01-01")
    return [
        (
            first_id + n,
            ticker,
            day(n),
            price,
            price,
            price,
            price,
            price,
            100,
            fetched_at,
        )
        for n, price in enumerate(prices)
    ]


def make_bars_df(spark: SparkSession, **prices: Sequence[float | None]) -> DataFrame:
    """Create a DataFrame of consecutive daily bars from one list of adjusted closes per ticker."""
    rows = [
        (ticker, day(n), price)
        for ticker in prices
        for n, price in enumerate(prices[ticker])
    ]
    return make_dataframe(
        spark, rows, "ticker string, trade_date date, adj_close double"
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in LANDED_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, load_definition(name))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result into a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ticker and trade date."""
    return [
        row[-1] for row in to_sorted_rows(df.select("ticker", "trade_date", column))
    ]


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that rows match in any order; also compare column names and types if ``expected`` has a schema."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert _column_types(table) == _column_types(expected)
        expected = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(table)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row} differs from {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def stopping_at(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, inject a failure on the next, and assert that the block raises it."""
    original_write = VersionedTable._write
    completed_writes = []

    def write_or_fail(self: VersionedTable, df: DataFrame, change: str) -> None:
        if self.path.endswith(f"/{table}"):
            if len(completed_writes) == after:
                raise RuntimeError("stopped on purpose")
            completed_writes.append(change)
        original_write(self, df, change)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedTable, "_write", write_or_fail)
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [repr(str(value)) for value in row if not isinstance(value, (float, list))]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and _is_close(
            [*left.values()], [*right.values()], tolerance
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=0, abs_tol=tolerance)
    return left == right

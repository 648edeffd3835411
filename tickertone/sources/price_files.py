"""Parse wide-format price downloads: CSV text with a ``FIELD_TICKER`` column per field and ticker.

Each download has its own header, so Spark's CSV reader cannot read them together. The header
is resolved per row instead, and the lines are exploded and parsed without a shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.values import bind, parse_number, parse_whole_number
from tickertone.schemas import DEFAULT_END, DEFAULT_START, PRICE_COLUMNS

# Maps source field names to bar columns.
FIELD_TO_COLUMN = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
DATE_FIELD = "Date"
PRICE_FIELD = "Adj Close"

LONG_BARS_SCHEMA = (
    "file_id bigint, line_no int, ticker string, trade_date date, open_price double,"
    " high_price double, low_price double, close_price double, adj_close double, volume bigint"
)


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Return one row per download with its status, line counts and missing optional fields."""
    data_lines = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    optional_fields = F.lit(
        [field for field in FIELD_TO_COLUMN if field != PRICE_FIELD]
    )
    is_valid = F.col("status") == "ok"

    def count_invalid_dates(date_pos: Column) -> Column:
        return F.size(
            F.filter(data_lines, lambda line: _parse_line_date(line, date_pos).isNull())
        )

    return _with_header(downloads).select(
        "file_id",
        "ticker",
        "status",
        F.size(data_lines).cast("bigint").alias("n_lines"),
        F.when(is_valid, bind(F.col("date_at"), count_invalid_dates))
        .cast("bigint")
        .alias("n_bad_dates"),
        F.when(
            is_valid,
            F.filter(optional_fields, lambda field: ~_has_ticker_column(field)),
        ).alias("absent_fields"),
    )


def get_rejected_downloads(downloads: DataFrame) -> DataFrame:
    """Return the downloads that fail validation, with their raw text and rejection reason."""
    rejected = _with_header(downloads).filter(F.col("status") != "ok")
    return rejected.select(*downloads.columns, F.col("status").alias("reason"))


def parse_long_bars(
    downloads: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """Unpivot valid downloads to one row per file, line and ticker, from ``start`` (inclusive) to ``end`` (exclusive).

    Non-numeric values, non-finite values and missing columns become null, except that a missing
    close column falls back to the adjusted close.
    """
    lines = (
        _with_header(downloads)
        .select(
            "file_id",
            "date_at",
            bind(F.col("names"), _column_positions).alias("places"),
            F.when(F.col("status") == "ok", F.col("lines")).alias("lines"),
        )
        .select(
            "file_id",
            "date_at",
            "places",
            F.posexplode_outer("lines").alias("line_at", "line"),
        )
        .withColumn("trade_date", _parse_line_date(F.col("line"), F.col("date_at")))
        .filter((F.col("trade_date") >= start) & (F.col("trade_date") < end))
        .withColumn("cells", F.split("line", ","))
    )

    def get_cell(column: str) -> Column:
        return F.get("cells", F.col(column) - 1)

    return lines.select("*", F.inline_outer("places")).select(
        "file_id",
        (F.col("line_at") + 1).alias("line_no"),
        "ticker",
        "trade_date",
        *[parse_number(get_cell(column)).alias(column) for column in PRICE_COLUMNS],
        parse_whole_number(get_cell("volume")).alias("volume"),
    )


def _with_header(downloads: DataFrame) -> DataFrame:
    """Add each download's lines, ticker-qualified column names, date column position and validation status."""
    text = F.replace(F.coalesce("csv_text", F.lit("")), F.lit("\r\n"), F.lit("\n"))

    def qualify_name(name: Column) -> Column:
        return F.when(
            name.isin(*FIELD_TO_COLUMN), _column_name(name, F.col("ticker"))
        ).otherwise(name)

    status = (
        F.when(F.col("csv_text").isNull() | (F.col("csv_text") == ""), "empty")
        .when(F.col("date_at") == 0, "no_date")
        .when(~_has_ticker_column(F.lit(PRICE_FIELD)), "no_price")
        .otherwise("ok")
    )
    return (
        downloads.withColumn("lines", F.split(text, "\n"))
        .withColumn("names", F.transform(F.split(F.col("lines")[0], ","), qualify_name))
        .withColumn("date_at", F.array_position("names", DATE_FIELD).cast("int"))
        .withColumn("status", status)
    )


def _column_name(field: Column, ticker: Column) -> Column:
    return F.concat(field, F.lit("_"), ticker)


def _has_ticker_column(field: Column) -> Column:
    return F.array_contains("names", _column_name(field, F.col("ticker")))


def _column_positions(names: Column) -> Column:
    """Return the 1-based field positions (0 if missing) for each ticker with an adjusted close column."""
    prefix = f"{PRICE_FIELD}_"
    adj_close_names = F.filter(
        names, lambda name: name.startswith(prefix) & (name != prefix)
    )
    tickers = F.transform(
        adj_close_names, lambda name: F.substr(name, F.lit(len(prefix) + 1))
    )

    def get_positions(ticker: Column) -> Column:
        pos = {
            column: F.array_position(names, _column_name(F.lit(field), ticker)).cast(
                "int"
            )
            for field, column in FIELD_TO_COLUMN.items()
        }
        pos["close_price"] = F.when(
            pos["close_price"] > 0, pos["close_price"]
        ).otherwise(pos["adj_close"])
        return F.struct(
            ticker.alias("ticker"), *[pos[column].alias(column) for column in pos]
        )

    return F.transform(F.array_distinct(tickers), get_positions)


def _parse_line_date(line: Column, date_pos: Column) -> Column:
    """Parse the ISO date at the start of a line's date field, ignoring any trailing time."""
    cell = F.get(F.split(line, F.lit(","), date_pos + 1), date_pos - 1)
    return F.regexp_extract(cell, r"^\d{4}-\d\d-\d\d", 0).try_cast("date")

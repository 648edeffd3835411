"""Clean and deduplicate downloaded price rows into the latest bar per ticker and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import date_array
from tickertone.functions.values import finite_or_null
from tickertone.operators.relational import (
    collect_distinct_dates,
    join_history,
    get_latest_records,
)
from tickertone.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS
from tickertone.sources.price_files import FIELD_TO_COLUMN

DOWNLOAD_ORDER = ("fetched_at", "bar_id")

MAX_LISTED_TICKERS = 200
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_SPAN = 64


def is_valid_bar() -> Column:
    """Return whether a row has a finite, positive adjusted close. Never null."""
    price = F.col("adj_close")
    return price.isNotNull() & (price > 0) & (price < float("inf"))


def get_valid_downloads(
    price_bars: DataFrame, value_cols: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Select the key, ``value_cols`` and download order of valid rows, replacing NaN and infinite prices with null."""
    cleaned_cols = [
        finite_or_null(F.col(name)).alias(name) if name in PRICE_COLUMNS else name
        for name in value_cols
    ]
    return price_bars.filter(is_valid_bar()).select(
        *BAR_KEY, *cleaned_cols, "bar_id", "fetched_at"
    )


def get_latest_bars(
    price_bars: DataFrame, value_cols: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Return ``value_cols`` from the latest valid download for each ticker and date."""
    return get_latest_records(
        get_valid_downloads(price_bars, value_cols), BAR_KEY, DOWNLOAD_ORDER
    ).drop(*DOWNLOAD_ORDER)


def get_bar_keys(price_bars: DataFrame) -> DataFrame:
    """Return the distinct ticker and date pairs that have a valid download."""
    return price_bars.filter(is_valid_bar()).select(*BAR_KEY).distinct()


def prefilter_downloads(
    ranges: DataFrame,
    price_bars: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Prune most ``price_bars`` rows outside the requested ranges before they are shuffled.

    The overall date bounds are pushed down to the scan, as is the ticker list if it is short.
    If the per-ticker date spans fit in ``max_broadcast_bytes``, a broadcast semi-join prunes further. All downloads
    of a bar share its ticker and date, so they are kept or dropped together.
    """
    trade_date = F.col("trade_date")
    span_start = F.col("first")
    span_end = F.col("stop")
    ranges_by_ticker = ranges.filter("start_date < end_date").groupBy(
        F.col("ticker").alias("wanted")
    )
    spans = ranges_by_ticker.agg(
        F.min("start_date").alias("first"), F.max("end_date").alias("stop")
    )
    size_aggs = [F.count("*"), F.sum(F.octet_length("wanted") + BYTES_PER_SPAN)]
    n_tickers, n_bytes, *bounds = spans.agg(
        *size_aggs, F.unix_date(F.min(span_start)), F.unix_date(F.max(span_end))
    ).first()
    if not n_tickers:
        return price_bars.limit(0)
    min_start, max_end = (F.date_from_unix_date(F.lit(bound)) for bound in bounds)
    pruned_df = price_bars.filter((trade_date >= min_start) & (trade_date < max_end))
    if n_bytes > max_broadcast_bytes:
        return pruned_df
    if n_tickers <= MAX_LISTED_TICKERS:
        pruned_df = pruned_df.filter(
            F.col("ticker").isin(
                [span.wanted for span in spans.select("wanted").collect()]
            )
        )
    return pruned_df.join(
        F.broadcast(spans),
        (F.col("ticker") == F.col("wanted"))
        & (trade_date >= span_start)
        & (trade_date < span_end),
        "semi",
    )


def join_bars_to_ranges(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each range to its ticker's bars from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
    trade_date = F.col("trade_date")
    return join_history(
        ranges,
        bars,
        (trade_date >= F.col("start_date")) & (trade_date < F.col("end_date")),
    )


def to_wide(bars: DataFrame, *extra_keys: Column) -> DataFrame:
    """Reshape bars to one row per date and field, with a ``FIELD_TICKER`` cell for each ticker, in ticker order.

    Any ``extra_keys`` are added to the grouping key, splitting a date's tickers across several rows.
    """
    bars_by_date = bars.groupBy("trade_date", *extra_keys).agg(
        F.sort_array(F.collect_list(F.struct("ticker", *BAR_VALUES))).alias("bars")
    )

    def build_row(field: str, column: str) -> Column:
        def build_cell(bar: Column) -> Column:
            name = F.concat(F.lit(f"{field}_"), bar["ticker"])
            return F.struct(
                name.alias("name"), bar[column].cast("double").alias("amount")
            )

        return F.struct(
            F.lit(field).alias("field"), F.transform("bars", build_cell).alias("cells")
        )

    return bars_by_date.select(
        "*", F.inline(F.array(*[build_row(*pair) for pair in FIELD_TO_COLUMN.items()]))
    ).drop("bars")


def from_wide(wide_df: DataFrame) -> DataFrame:
    """Convert the output of ``to_wide`` back to one bar per ticker and date."""
    cells = wide_df.select("trade_date", "field", F.inline("cells"))
    ticker = F.substr("name", F.length("field") + 2).alias("ticker")
    field_aggs = [
        F.max(F.when(F.col("field") == field, F.col("amount"))).alias(column)
        for field, column in FIELD_TO_COLUMN.items()
    ]
    bars = cells.groupBy(ticker, "trade_date").agg(*field_aggs)
    return bars.withColumn("volume", F.col("volume").try_cast("bigint"))


def audit_history(price_bars: DataFrame) -> DataFrame:
    """Count the rejected rows, restated days and missing trading days for each ticker.

    A trading day is one on which any ticker has a valid row.
    """
    calendar = date_array(collect_distinct_dates(price_bars.filter(is_valid_bar())))
    price = F.when(is_valid_bar(), F.col("adj_close")).alias("price")
    daily_stats = (
        price_bars.select("bar_id", *BAR_KEY, price)
        .distinct()
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("price").alias("n_usable"),
            (F.min("price") < F.max("price")).alias("restated"),
        )
    )
    bar_date = F.when(F.col("n_usable") > 0, F.col("trade_date"))
    ticker_stats = daily_stats.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_usable")).alias("n_refused"),
        F.count(bar_date).alias("n_bars"),
        F.min(bar_date).alias("first_date"),
        F.max(bar_date).alias("last_date"),
        F.count_if("restated").alias("n_restated"),
    )
    first_pos, last_pos = (
        F.array_position(calendar, F.col(name)) for name in ("first_date", "last_date")
    )
    return ticker_stats.withColumn(
        "n_missing", F.coalesce(last_pos - first_pos + 1 - F.col("n_bars"), F.lit(0))
    )

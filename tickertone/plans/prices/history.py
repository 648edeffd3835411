"""Jobs that process the history of downloaded daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.bars import (
    audit_history,
    join_bars_to_ranges,
    get_latest_bars,
    prefilter_downloads,
    to_wide,
)
from tickertone.operators.stores import BarStore
from tickertone.plans.inputs import (
    load_bars,
    load_price_rows,
    load_requests,
    filter_to_watchlist,
)
from tickertone.schemas import BAR_KEY, BAR_VALUES, RANGE_KEY
from tickertone.session import get_job_dir
from tickertone.sources.landing import stream_table
from tickertone.streaming.runner import run_available_now, foreach_batch


def price_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed price rows into a table of the latest bars in micro-batches.

    Rows without a finite, positive adjusted close are quarantined in ``refused_bars``. A rerun with the same
    ``out_dir`` resumes from the checkpoint and processes only unfinished batches.
    """
    job_dir = get_job_dir(spark, "price_upsert", out_dir)
    store = BarStore(spark, job_dir)
    price_stream = stream_table(spark, data_dir, "price_bars", job_dir)
    run_available_now(
        spark,
        foreach_batch(price_stream, store.merge, f"{job_dir}/progress/price_upsert"),
    )
    return store.bars.read()


def price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every bar in each run request's date range (end date exclusive).

    Only the requested dates and tickers are read and deduplicated.
    """
    requests = load_requests(spark, data_dir).select("request_id", *RANGE_KEY)
    bars = join_bars_to_ranges(
        requests,
        get_latest_bars(
            prefilter_downloads(requests, load_price_rows(spark, data_dir))
        ),
    )
    return bars.select("request_id", *BAR_KEY, *BAR_VALUES)


def price_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the watchlist tickers' bars to the wide download format, with one row per date and field.

    Row size grows with the watchlist. For millions of tickers, use ``price_sheets``.
    """
    return to_wide(filter_to_watchlist(load_bars(spark, data_dir), data_dir))


def price_sheets(spark: SparkSession, data_dir: str, sheets: int = 64) -> DataFrame:
    """Pivot the watchlist tickers' bars to wide format, hash-bucketing tickers into sheets to limit row size.

    A ticker's ``sheet`` depends only on its name and the number of sheets.
    """
    sheet = F.pmod(F.hash("ticker"), F.lit(sheets)).alias("sheet")
    return to_wide(filter_to_watchlist(load_bars(spark, data_dir), data_dir), sheet)


def price_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's invalid rows, restated days and gaps, which distort row-based windows."""
    return audit_history(load_price_rows(spark, data_dir))

"""Jobs that validate and load wide-format price downloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.schemas import DEFAULT_END, DEFAULT_START
from tickertone.session import run_in_parallel, get_job_dir
from tickertone.sources.landing import read_table
from tickertone.sources.price_files import (
    LONG_BARS_SCHEMA,
    parse_long_bars,
    get_rejected_downloads,
    validate_downloads,
)
from tickertone.sources.tables import VersionedTable


def price_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each download has date and adjusted close columns, and count its lines without a date."""
    return validate_downloads(read_table(spark, data_dir, "price_files"))


def price_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Load the downloaded prices from ``start`` to ``end`` (exclusive) into a long-format table of bars.

    Invalid downloads are quarantined in ``rejected_downloads`` with the rejection reason. Only new rows
    are inserted, so the job is idempotent.
    """
    job_dir = get_job_dir(spark, "price_load", out_dir)
    downloads = read_table(spark, data_dir, "price_files")
    line_key = ["file_id", "line_no", "ticker"]
    bars_table = VersionedTable(
        spark, f"{job_dir}/long_bars", line_key, LONG_BARS_SCHEMA
    )
    quarantine = VersionedTable(spark, f"{job_dir}/rejected_downloads", ["file_id"])
    run_in_parallel(
        spark,
        [
            lambda: bars_table.insert(parse_long_bars(downloads, start, end)),
            lambda: quarantine.insert(get_rejected_downloads(downloads)),
        ],
    )
    return bars_table.read().filter(
        (F.col("trade_date") >= start) & (F.col("trade_date") < end)
    )

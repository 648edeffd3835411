"""Jobs that export and import bars and stories as text files, for exchange with other tools."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.bars import DOWNLOAD_ORDER, get_valid_downloads
from tickertone.operators.relational import get_latest_records
from tickertone.operators.stores import BARS_SCHEMA, STORIES_SCHEMA
from tickertone.operators.stories import news_date
from tickertone.plans.inputs import FEATURE_INPUTS, load_price_rows, load_scorer
from tickertone.plans.news.archive import news_dedup
from tickertone.schemas import BAR_KEY, BAR_VALUES, STORY_KEY
from tickertone.session import run_in_parallel, get_job_dir, materialize
from tickertone.sources import files
from tickertone.sources.landing import get_stored_input_table, table_path
from tickertone.sources.provenance import get_or_build_version, snapshot_landed_tables
from tickertone.sources.tables import VersionedTable
from tickertone.sources.text_files import (
    TEXT_FORMATS,
    read_text_table_with_rejects,
    write_text_table,
)


class ExchangeSpec(NamedTuple):
    """Describes a record type in the files. ``needed`` lists its required columns, starting with the id column."""

    source: str
    schema: str
    needed: tuple[str, ...]
    dated_by: str


EXCHANGE_SPECS = {
    "price_bars": ExchangeSpec(
        "bar", BARS_SCHEMA, ("bar_id", *BAR_KEY, "adj_close"), "trade_date"
    ),
    "headlines": ExchangeSpec(
        "story", STORIES_SCHEMA, ("item_id", *STORY_KEY), "news_date"
    ),
}


def text_file_exchange(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the latest bars and scored stories as CSV and JSON Lines, and return the rows reloaded from each.

    The files are written to ``files`` under ``out_dir``. Other jobs can use its ``from_csv`` and ``from_json``
    subdirectories as their ``data_dir``.
    """
    job_dir = get_job_dir(spark, "text_file_exchange", out_dir)
    export_dir = export_text_files(spark, data_dir, f"{job_dir}/files")
    load_tasks = [
        partial(load_text_files, spark, export_dir, fmt, f"{job_dir}/from_{fmt}")
        for fmt in TEXT_FORMATS
    ]
    return reduce(DataFrame.union, run_in_parallel(spark, load_tasks))


def export_text_files(spark: SparkSession, data_dir: str, base_dir: str) -> str:
    """Write the latest bars and scored stories in both formats, and return the export directory.

    The write is skipped if the last export in ``base_dir`` was built from the same landed files.
    """

    def write_table(version_dir: str, name: str, df: DataFrame) -> None:
        df = materialize(df, name)
        for fmt in TEXT_FORMATS:
            write_text_table(
                df,
                table_path(version_dir, name, fmt),
                fmt,
                EXCHANGE_SPECS[name].dated_by,
            )

    def write_version(version_dir: str) -> None:
        tables = {
            "price_bars": get_latest_records(
                get_valid_downloads(load_price_rows(spark, data_dir)),
                BAR_KEY,
                DOWNLOAD_ORDER,
            ),
            "headlines": load_scorer(spark, data_dir)
            .score(news_dedup(spark, data_dir))
            .select(news_date(), "*"),
        }
        run_in_parallel(
            spark,
            [partial(write_table, version_dir, *table) for table in tables.items()],
        )
        files.write_text(spark, f"{version_dir}/_SUCCESS", "")

    return get_or_build_version(
        spark,
        base_dir,
        snapshot_landed_tables(spark, data_dir, FEATURE_INPUTS),
        write_version,
    )


def load_text_files(
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    out_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load bars and stories from CSV or JSON files into tables in ``out_dir`` that other jobs can read.

    Rows are optionally filtered by ``tickers``, ``start`` (inclusive) and ``end`` (exclusive). Malformed records
    are quarantined in ``unreadable_price_bars`` and ``unreadable_headlines``. The files have no fetch time for
    stories, so ``fetched_at`` is set to ``published_at``. A rerun overwrites the tables.
    """
    if file_format not in TEXT_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use {' or '.join(TEXT_FORMATS)}"
        )
    job_dir = get_job_dir(spark, "load_text_files", out_dir)

    def load_table(name: str, spec: ExchangeSpec) -> DataFrame:
        path = table_path(data_dir, name, file_format)
        df, rejected_df = read_text_table_with_rejects(
            spark, path, file_format, spec.schema, spec.needed, start, end
        )
        VersionedTable(spark, f"{job_dir}/unreadable_{name}", ["file", "raw"]).replace(
            rejected_df.distinct()
        )
        if spec.source == "story":
            df = df.withColumns(
                {"news_date": news_date(), "fetched_at": F.col("published_at")}
            )
        if tickers is not None:
            df = df.filter(F.col("ticker").isin(list(tickers)))
        if start:
            df = df.filter(F.col(spec.dated_by) >= start)
        if end:
            df = df.filter(F.col(spec.dated_by) < end)
        loaded_df = get_stored_input_table(spark, job_dir, name).replace(df)
        return loaded_df.select(
            F.lit(spec.source).alias("source"),
            F.col(spec.needed[0]).alias("source_id"),
            "*",
        )

    bars, stories = run_in_parallel(
        spark, [partial(load_table, *entry) for entry in EXCHANGE_SPECS.items()]
    )
    combined_df = bars.unionByName(stories, allowMissingColumns=True).withColumn(
        "file_format", F.lit(file_format)
    )
    story_cols = ("published_at", "provider", "headline", "sentiment")
    return combined_df.select(
        "file_format", "source", "source_id", *BAR_KEY, *BAR_VALUES, *story_cols
    )

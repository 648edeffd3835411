"""Tests for lossless CSV and JSON Lines round trips, partition pruning and predicate pushdown."""

import csv
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import HEADLINES, PRICE_BARS, RUN_REQUESTS
from tests.support import (
    LEXICON,
    make_arrow_table,
    assert_results_equal,
    utc_timestamp,
    make_bar_rows,
    configured,
    day,
    run_sql_definition,
    make_dataframe,
    write_landing_tables,
    to_sorted_rows,
)
from tickertone import jobs
from tickertone.operators import bars
from tickertone.plans.exchange import export_text_files
from tickertone.sources.landing import FORMATS
from tickertone.sources.text_files import TEXT_FORMATS

# Synthetic headlines that a misconfigured reader or writer would trim, split or parse as null.
SPECIAL_CHARS = ['"', '""', "\r\n", *",\\\n\r \t\0\x1a\x85\ufeff\u2028#'a🔥"]
EDGE_CASE_STRINGS = [
    *["null", "NULL", "NaN", "\\N", "{}", '"' * 70_000, *SPECIAL_CHARS],
    *(
        "".join(random.Random(seed).choices(SPECIAL_CHARS, k=2 + seed % 9))
        for seed in range(500)
    ),
]
EDGE_CASE_FLOATS = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, 2e23, 1 / 3]


def write_external_table(data_dir, name, rows, file_format, leave_out=()):
    """Write a table as an external tool would.

    Text formats get reordered columns and an extra column, and CSV uses CRLF line endings.
    """
    table = make_arrow_table(rows, name).drop_columns(list(leave_out))
    path = data_dir / f"{name}.{file_format}"
    path.mkdir(parents=True)
    records = [{"extra": 1, **dict(reversed(row.items()))} for row in table.to_pylist()]
    if file_format == "parquet":
        pq.write_table(table, path / "part")
    elif file_format == "json":
        (path / "part").write_text(
            "\n".join(json.dumps(record, default=str) for record in records)
        )
    else:
        non_finite_literals = {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
        csv_rows = [
            [non_finite_literals.get(str(value), value) for value in record.values()]
            for record in records
        ]
        with open(path / "part", "w", newline="") as file:
            csv.writer(file).writerows([list(records[0]), *csv_rows])


@pytest.fixture(scope="module")
def exchanged(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("exchange")
    noon = utc_timestamp("2025-03-01 12:00:00.000001")
    edge_headlines = [
        (1_000 + n, "", "", noon, text, noon)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    edge_bars = [
        (900 + n, " N,A ", day(n), -0.0, None, -x, x, 1 / 3, -(2**63), noon)
        for n, x in enumerate(EDGE_CASE_FLOATS)
    ]
    data_dir = write_landing_tables(
        base_dir / "data",
        lexicon=LEXICON,
        price_bars=PRICE_BARS + edge_bars,
        headlines=HEADLINES + edge_headlines,
    )
    return (
        data_dir,
        base_dir / "out",
        jobs.text_file_exchange(spark, data_dir, f"{base_dir}/out"),
    )


def test_round_trip_preserves_all_values(exchanged):
    data_dir, _, result = exchanged
    assert_results_equal(
        result, run_sql_definition(data_dir, "text_file_exchange"), tolerance=0
    )


def test_stdlib_parsers_read_exported_headlines_unchanged(exchanged):
    data_dir, out_dir, _ = exchanged
    for file_format, parse_records in (
        ("csv", csv.DictReader),
        ("json", lambda lines: map(json.loads, lines)),
    ):
        headlines = []
        for path in out_dir.glob(f"files/*/headlines.{file_format}/*/part-*"):
            with open(path, newline="", encoding="utf-8") as file:
                headlines += [record["headline"] for record in parse_records(file)]
        assert sorted(headlines) == sorted(
            run_sql_definition(data_dir, "news_dedup")["headline"].to_pylist()
        )


def test_rerun_is_idempotent_and_loaded_tables_feed_downstream_jobs(spark, exchanged):
    data_dir, out_dir, result = exchanged
    exported_paths = sorted(out_dir.glob("files/**/*"))
    assert_results_equal(
        jobs.text_file_exchange(spark, data_dir, str(out_dir)), result, 0
    )
    assert sorted(out_dir.glob("files/**/*")) == exported_paths
    assert_results_equal(
        jobs.feature_table(spark, f"{out_dir}/from_csv"),
        run_sql_definition(data_dir, "feature_table"),
    )


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_load_quarantines_malformed_records_and_prunes_month_partitions(
    spark, tmp_path, file_format
):
    rows = make_bar_rows("AAA", [1.0] * 90) + make_bar_rows("BBB", [2.0] * 90, 100)
    export_dir = Path(
        export_text_files(
            spark,
            write_landing_tables(tmp_path / "data", price_bars=rows),
            f"{tmp_path}/files",
        )
    )
    [january_file], [february_file] = (
        export_dir.glob(f"price_bars.{file_format}/month={n}/part-*")
        for n in (202501, 202502)
    )
    *leading_lines, last_line = february_file.read_text().splitlines()

    # Deliberately malformed records: an invalid date, a truncated line, an HTML tag and a missing date.
    quoted_date = next(f'"{day(n)}"' for n in range(90) if str(day(n)) in last_line)
    null_literal = '""' if file_format == "csv" else "null"
    malformed = [
        last_line.replace(quoted_date, '"2025-02-30"'),
        last_line[: last_line.index(",")],
        "<html>",
        last_line.replace(quoted_date, null_literal),
    ]
    header = leading_lines[:1] if file_format == "csv" else []
    for part_file in (january_file, february_file):
        part_file.with_name("broken").write_text("\n".join([*header, *malformed, ""]))

    loaded_df = jobs.load_text_files(
        spark,
        str(export_dir),
        file_format,
        f"{tmp_path}/out",
        ["BBB"],
        day(40),
        day(70),
    )
    assert_results_equal(
        loaded_df.select("ticker", "trade_date"),
        [("BBB", day(n)) for n in range(40, 70)],
    )
    quarantined = to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable_price_bars").select(
            "raw", "file"
        )
    )
    assert len(quarantined) == len(malformed) and set(malformed[:3]) < {
        raw.strip() for raw, _ in quarantined
    }
    assert all(file.endswith("month=202502/broken") for _, file in quarantined)


@pytest.mark.parametrize("file_format", FORMATS)
def test_batch_and_streaming_results_match_across_formats(
    spark, awkward_dir, tmp_path, file_format
):
    write_external_table(tmp_path, "price_bars", PRICE_BARS, file_format)
    write_external_table(tmp_path, "run_requests", RUN_REQUESTS, file_format)
    assert_results_equal(
        jobs.price_scan(spark, str(tmp_path)),
        run_sql_definition(awkward_dir, "price_scan"),
        0,
    )
    assert_results_equal(
        jobs.price_upsert(spark, str(tmp_path)),
        run_sql_definition(awkward_dir, "price_upsert"),
        0,
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_request_filters_are_pushed_down_to_scan(spark, tmp_path, file_format):
    ranges = [
        ("AAA", day(9), day(12)),
        ("B.B", day(5), day(7)),
        ("FLAT", day(30), day(0)),
    ]
    requests = [
        (n, *ticker_range, None, None, utc_timestamp("2025-09-01"))
        for n, ticker_range in enumerate(ranges)
    ]
    write_external_table(
        tmp_path, "price_bars", PRICE_BARS, file_format, leave_out=["volume"]
    )
    write_external_table(tmp_path, "run_requests", requests, "parquet")
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result = jobs.price_scan(spark, str(tmp_path))
        plan = result._jdf.queryExecution().executedPlan().toString()
    [scan] = [
        line for line in plan.splitlines() if "FileScan" in line and "adj_close" in line
    ]
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(trade_date,2025-01-06), LessThan(trade_date,2025-01-13)"
        in pushed_filters
    )
    assert "In(ticker, [AAA,B.B])" in pushed_filters or file_format == "csv"
    assert_results_equal(
        result.select("request_id", "volume"), [(0, None)] * 3 + [(1, None)] * 2
    )


def test_prefilter_broadcasts_many_tickers_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bars, "MAX_LISTED_TICKERS", 1)
    bars_df = make_dataframe(
        spark,
        [row for ticker in "ABC" for row in make_bar_rows(ticker, [1.0] * 20)],
        "price_bars",
    )
    ranges = [("A", day(2), day(4)), ("B", day(9), day(12))]
    ranges_df = make_dataframe(
        spark, ranges, "ticker string, start_date date, end_date date"
    )
    assert bars.prefilter_downloads(ranges_df, bars_df).count() == 5
    no_broadcast_df = bars.prefilter_downloads(
        ranges_df, bars_df, max_broadcast_bytes=100
    )
    assert (
        no_broadcast_df.count() == 30
        and "Join"
        not in no_broadcast_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_landing_file_with_missing_price_column_or_malformed_record_raises(
    spark, tmp_path, file_format
):
    write_external_table(
        tmp_path / "unpriced",
        "price_bars",
        PRICE_BARS,
        file_format,
        leave_out=["adj_close"],
    )
    with pytest.raises(ValueError, match="Missing column in price_bars: adj_close"):
        jobs.bollinger_bands(spark, f"{tmp_path}/unpriced")

    write_external_table(tmp_path, "price_bars", PRICE_BARS, file_format)
    file = tmp_path / f"price_bars.{file_format}" / "part"
    file.write_text(file.read_text().replace("2025-01-02", "yesterday-ish"))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        jobs.bollinger_bands(spark, str(tmp_path)).collect()

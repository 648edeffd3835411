"""Tests that stored features and models track their provenance and are rebuilt only when stale."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LEXICON,
    make_arrow_table,
    utc_timestamp,
    make_bar_rows,
    day,
    write_landing_tables,
)
from tickertone import jobs
from tickertone.models.settings import Boosting
from tickertone.sources import files
from tickertone.sources.provenance import (
    StaleError,
    get_or_build_version,
    find_changed_tables,
    snapshot_landed_tables,
)

EARLY = utc_timestamp("2025-09-30 23:59:59.999999")
LATE = utc_timestamp("2025-10-01")
SMALL_BOOSTING = Boosting(n_trees=5)
OTHER_LEXICON = [("good", "valence", 0.5), *LEXICON[1:]]

PRICES = [100.0 + 7 * (n * n % 11) for n in range(30)]
KNOWN_TICKERS = [
    "SAME",
    "REFETCHED",
    "RESTATED",
    "LONGER",
    "NEWS",
    "WEEKEND",
    "UNFOLLOWED",
]
TABLES = {
    "lexicon": LEXICON,
    "watchlist": [
        (ticker, None) for ticker in (*KNOWN_TICKERS[:-1], "LISTED", "UNPRICED")
    ],
    "price_bars": [
        *[
            (*row[:-1], EARLY)
            for n, ticker in enumerate(KNOWN_TICKERS)
            for row in make_bar_rows(ticker, PRICES, 100 * n)
        ],
        *make_bar_rows("LISTED", PRICES, 1_000),
        (2_000, "REFETCHED", day(30), None, 0.0, float("nan"), 1.0, 1.0, None, EARLY),
        (2_001, "REFETCHED", day(30), 0.0, -0.0, None, 1.0, 1.0, 0, LATE),
        *[(2_002, "RESTATED", day(3), *[PRICES[3]] * 5, 101, LATE)] * 2,
        (2_003, "LONGER", day(30), *[99.0] * 5, 100, LATE),
    ],
    "headlines": [
        (1, "REFETCHED", "yahoo", utc_timestamp("2025-01-02"), "good", EARLY),
        (2, "REFETCHED", "finnhub", utc_timestamp("2025-01-02"), "good", LATE),
        *[
            (
                3,
                "NEWS",
                "yahoo",
                utc_timestamp("2025-01-02"),
                "neither here nor there",
                LATE,
            )
        ]
        * 2,
        (4, "WEEKEND", "yahoo", utc_timestamp("2025-06-01"), "bad", LATE),
        (5, "LONGER", "yahoo", utc_timestamp("2025-01-31"), "bad", EARLY),
    ],
}
EXPECTED_CHANGES = [
    ("SAME", "current", 30, 0, 0, 0),
    ("REFETCHED", "current", 31, 0, 0, 0),
    ("WEEKEND", "current", 30, 0, 0, 0),
    ("RESTATED", "stale", 30, 0, 1, 0),
    ("LONGER", "stale", 31, 1, 0, 0),
    ("NEWS", "stale", 30, 0, 0, 1),
    ("LISTED", "new", 30, 30, 0, 0),
]


def overwrite_table(data_dir, table_name, rows):
    pq.write_table(
        make_arrow_table(rows, table_name), f"{data_dir}/{table_name}.parquet"
    )


def test_detects_new_tables_and_files_but_ignores_missing_data_dir(spark, tmp_path):
    (tmp_path / "lexicon.parquet").mkdir()
    pq.write_table(
        make_arrow_table(LEXICON, "lexicon"), tmp_path / "lexicon.parquet" / "first"
    )
    snapshot = snapshot_landed_tables(spark, str(tmp_path), ["lexicon", "headlines"])
    (tmp_path / "lexicon.parquet" / "_SUCCESS").touch()
    assert find_changed_tables(spark, snapshot) == []
    pq.write_table(
        make_arrow_table([], "lexicon"), tmp_path / "lexicon.parquet" / "second"
    )
    overwrite_table(tmp_path, "headlines", [])
    assert find_changed_tables(spark, snapshot) == ["lexicon", "headlines"]
    assert (
        find_changed_tables(spark, snapshot | {"data_dir": f"{tmp_path}/elsewhere"})
        == []
    )


def test_version_is_rebuilt_only_after_provenance_change_or_interrupted_build(
    spark, tmp_path
):
    def write_version(version_path):
        files.write_text(spark, f"{version_path}/_SUCCESS", "")

    versions = [
        get_or_build_version(spark, str(tmp_path), {"size": size}, write_version)[-1]
        for size in (1, 1, 2, 2)
    ]
    write_version(files.next_version_path(spark, str(tmp_path)))
    assert [
        *versions,
        get_or_build_version(spark, str(tmp_path), {"size": 2}, write_version)[-1],
    ] == list("11224")


def test_lexicon_content_change_raises_stale_error(spark, tmp_path):
    data_dir = write_landing_tables(tmp_path / "data", **TABLES)
    jobs.news_store_merge(spark, data_dir, f"{tmp_path}/out")
    overwrite_table(data_dir, "lexicon", LEXICON[::-1])
    jobs.news_store_merge(spark, data_dir, f"{tmp_path}/out")
    overwrite_table(data_dir, "lexicon", OTHER_LEXICON)
    streams = [
        "news_ingest",
        "daily_sentiment",
        "cashtag_windows",
        "sentiment_join",
        "predict",
    ]
    for job_name in [
        "news_store_merge",
        "feature_refresh",
        *(f"stream_{stream}" for stream in streams),
    ]:
        with pytest.raises(StaleError, match="was built before lexicon changed"):
            getattr(jobs, job_name)(spark, data_dir, f"{tmp_path}/out")

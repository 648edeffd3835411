"""Test parameters, quarantining and idempotency of the jobs that ingest price downloads and news responses."""

import json
from datetime import date

import pytest

from tests.awkward import JANUARY_2
from tests.support import (
    assert_results_equal,
    utc_timestamp,
    make_bar_rows,
    day,
    run_sql_definition,
    make_dataframe,
    write_landing_tables,
    to_sorted_rows,
    sample_dir,
)
from tickertone import jobs
from tickertone.operators.bars import from_wide
from tickertone.plans.inputs import load_bars, filter_to_watchlist
from tickertone.sources.news_feeds import (
    FEED_SPECS,
    filter_delivered_items,
    parse_feed_items,
)
from tickertone.sources.tables import VersionedTable


def parse_feed_payload(spark, provider, payload, **limits):
    response = make_dataframe(
        spark,
        [(1, "AAA", provider, payload, utc_timestamp("2025-09-01"))],
        "news_responses",
    )
    return parse_feed_items(response, **limits)


def test_invalid_item_does_not_affect_other_items(spark):
    payload = json.dumps(
        [{"providerPublishTime": JANUARY_2, "title": "a"}, "error", {"title": "b"}]
    )
    assert_results_equal(
        parse_feed_payload(spark, "yahoo", payload).select(
            "pos", "published_at", "reason"
        ),
        [
            (0, utc_timestamp("2025-01-02 14:00"), None),
            (1, None, "not_object"),
            (2, None, "bad_time"),
        ],
    )


def test_duplicate_json_key_keeps_last_value(spark):
    payload = f'[{{"title": "a", "title": "b", "providerPublishTime": {JANUARY_2}}}]'
    assert_results_equal(
        filter_delivered_items(parse_feed_payload(spark, "yahoo", payload)).select(
            "headline"
        ),
        [("b",)],
    )


def test_payload_with_trailing_content_is_malformed(spark):
    # Deliberately malformed payloads that would parse if embedded in a JSON object or array.
    suffixes = [',"k":1', ",1", "]", ',"end"]', " x"]
    payloads = [
        (
            provider,
            json.dumps({feed.items_field: [{}]} if feed.items_field else [{}]) + suffix,
        )
        for provider, feed in FEED_SPECS.items()
        for suffix in suffixes
    ] + [("yahoo", '"error","code":500')]
    responses = [
        (n, "AAA", *pair, utc_timestamp("2025-09-01"))
        for n, pair in enumerate(payloads)
    ]
    items = parse_feed_items(make_dataframe(spark, responses, "news_responses"))
    assert_results_equal(
        items.select("pos", "reason"), [(-1, "malformed")] * len(payloads)
    )


def test_non_string_headlines_are_dropped(spark):
    payload = json.dumps(
        [
            {"providerPublishTime": JANUARY_2, "title": title}
            for title in ({"t": "x"}, [1], 7, "7")
        ]
    )
    assert_results_equal(
        filter_delivered_items(parse_feed_payload(spark, "yahoo", payload)).select(
            "pos", "headline"
        ),
        [(3, "7")],
    )


def test_invalid_items_count_toward_cap(spark):
    payload = json.dumps(
        [{"datetime": JANUARY_2, "headline": text} for text in ("", "b", "c")]
    )
    assert_results_equal(
        filter_delivered_items(
            parse_feed_payload(spark, "finnhub", payload, cap=2)
        ).select("headline"),
        [("b",)],
    )


@pytest.mark.parametrize(("cap", "expected"), [(500, 100), (7, 7), (0, 0)])
def test_search_page_is_capped_at_100_posts(spark, cap, expected):
    payload = json.dumps({"data": [{"text": "a"}] * 120})
    assert (
        filter_delivered_items(
            parse_feed_payload(spark, "twitter", payload, cap=cap)
        ).count()
        == expected
    )


def test_date_range_ends_at_midnight_inclusive(spark):
    timestamps = [
        "2030-04-30T23:59:59Z",
        "2030-05-01T00:00:00Z",
        "2030-05-02T00:00:00Z",
        "2030-05-02T00:00:01Z",
    ]
    payload = json.dumps(
        {
            "articles": [
                {"publishedAt": timestamp, "title": "a"} for timestamp in timestamps
            ]
        }
    )
    items = parse_feed_payload(
        spark, "newsapi", payload, start=date(2030, 5, 1), end=date(2030, 5, 2)
    )
    assert_results_equal(filter_delivered_items(items).select("pos"), [(1,), (2,)])


def test_response_rejects_is_idempotent_and_stores_raw_text(
    spark, awkward_dir, tmp_path
):
    first_run_rows = to_sorted_rows(
        jobs.response_rejects(spark, awkward_dir, str(tmp_path))
    )
    assert_results_equal(
        jobs.response_rejects(spark, awkward_dir, str(tmp_path)), first_run_rows
    )
    stored_rejects = spark.read.parquet(f"{tmp_path}/response_rejects")
    assert stored_rejects.count() == len(first_run_rows)
    raw_texts = set(to_sorted_rows(stored_rejects.select("reason", "raw")))
    assert {("malformed", "<html>"), ("not_object", '"error"')} <= raw_texts


def test_price_load_is_idempotent_and_quarantines_invalid_files(
    spark, awkward_dir, tmp_path
):
    expected = [
        (0, 2, "AAA", day(1), None, None, None, None, 1.5, 12),
        (0, 4, "AAA", day(1), None, None, None, None, 1.5, 12),
        (2, 4, "AAA", day(2), None, None, None, None, None, 1000),
    ]
    for _ in range(2):
        assert_results_equal(
            jobs.price_load(spark, awkward_dir, str(tmp_path), day(1), day(3)), expected
        )
    rejects = VersionedTable(
        spark, f"{tmp_path}/rejected_downloads", ["file_id"]
    ).read()
    assert_results_equal(
        rejects.select("file_id", "reason"),
        [
            (4, "no_price"),
            (5, "no_date"),
            (7, "no_date"),
            (8, "no_date"),
            (9, "empty"),
            (10, "empty"),
        ],
    )


def test_bars_round_trip_through_wide_format(spark, awkward_dir):
    wide_df = jobs.price_reshape(spark, awkward_dir)
    assert_results_equal(
        from_wide(wide_df),
        filter_to_watchlist(load_bars(spark, awkward_dir), awkward_dir),
    )


def test_wide_format_has_one_row_per_date_and_field_for_large_watchlist(
    spark, tmp_path
):
    bars = [row for n in range(20) for row in make_bar_rows(f"T{n}", [1.0, 2.0], 2 * n)]
    data_dir = write_landing_tables(
        tmp_path, price_bars=bars, watchlist=[(f"T{n}", None) for n in range(200_001)]
    )
    assert_results_equal(
        jobs.price_reshape(spark, data_dir).selectExpr("size(cells)"), [(20,)] * 12
    )


def test_price_sheets_round_trip_with_bounded_width_and_unique_keys(spark):
    data_dir = sample_dir("sf0.01")
    wide_df = jobs.price_sheets(spark, data_dir, sheets=4)
    assert wide_df.selectExpr(
        "max(size(cells)) <= 20 and count(*) = count(distinct trade_date, sheet, field)"
    ).first()[0]
    assert_results_equal(
        from_wide(wide_df), filter_to_watchlist(load_bars(spark, data_dir), data_dir)
    )


def test_download_features_builds_features_and_bars_for_downstream_jobs(
    spark, tmp_path
):
    early = utc_timestamp("2025-02-01")
    late = utc_timestamp("2025-03-01")
    files = [
        (
            9,
            "AAA",
            "Date,Adj Close_AAA,Adj Close_BBB\n2025-01-02,8,5\n2025-01-03,1,\n2025-01-06,5,",
            early,
        ),
        (1, "AAA", "Date,Adj Close\n2025-01-03,9\n2025-01-03,10\n2025-01-06,0", late),
        (2, "AAA", "Open\n1", late),
    ]
    posts = [
        {"created_at": "2025-01-02T10:00:00Z", "text": text}
        for text in ("good", "good", None, "")
    ]
    response = (
        1,
        "AAA",
        "twitter",
        json.dumps({"data": [*posts, {"text": "bad"}]}),
        late,
    )
    lexicon = [("good", "valence", 1.0), ("bad", "valence", -1.0)]
    data_dir = write_landing_tables(
        tmp_path / "data",
        price_files=files,
        news_responses=[response] * 2,
        lexicon=lexicon,
    )
    for _ in range(2):
        features = jobs.download_features(spark, data_dir, f"{tmp_path}/out")
        assert_results_equal(
            features.select(
                "ticker",
                "trade_date",
                "file_id",
                "adj_close",
                "returns",
                "sentiment_1",
                "target",
            ),
            [
                ("AAA", day(1), 9, 8.0, 0.0, 0.0, 1),
                ("AAA", day(2), 1, 10.0, 0.25, 0.125, 0),
                ("AAA", day(5), 9, 5.0, -0.5, 0.0, 0),
                ("BBB", day(1), 9, 5.0, 0.0, 0.0, 0),
            ],
        )
    indicators = jobs.technical_indicators(spark, f"{tmp_path}/out").where(
        "ticker = 'AAA'"
    )
    assert_results_equal(
        indicators.select("trade_date", "ema_3"),
        [(day(1), 8.0), (day(2), 9.0), (day(5), 7.0)],
    )
    assert spark.read.parquet(f"{tmp_path}/out/rejected_downloads").count() == 1


def test_archive_feed_can_replace_headlines_landing_table(spark, awkward_dir, tmp_path):
    jobs.archive_news_feed(spark, awkward_dir, str(tmp_path))
    spark.read.parquet(f"{awkward_dir}/lexicon.parquet").write.parquet(
        f"{tmp_path}/lexicon.parquet"
    )
    feed = run_sql_definition(awkward_dir, "archive_news_feed").to_pandas()
    daily_scores = feed.groupby(["ticker", feed.published_at.dt.date]).sentiment
    expected = [(*key, len(scores), scores.mean()) for key, scores in daily_scores]
    assert_results_equal(
        jobs.daily_sentiment(spark, str(tmp_path)).drop("n_positive", "n_negative"),
        expected,
    )

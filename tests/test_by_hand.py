"""Check reports against manually calculated results on a small synthetic market dataset."""

from statistics import correlation, stdev

import pytest

from tests.support import (
    assert_results_equal,
    utc_timestamp,
    make_bar_rows,
    day,
    write_landing_tables,
)
from tickertone import jobs

LATER = utc_timestamp("2026-02-01")


def make_signal_rows(ticker, model_type, probabilities):
    return [
        (ticker, model_type, day(n), probability, LATER)
        for n, probability in probabilities.items()
    ]


def make_story_row(ticker, provider, published, headline, fetched=None):
    return (
        ticker,
        provider,
        utc_timestamp(f"2025-01-{published}"),
        headline,
        utc_timestamp(f"2025-01-{fetched or published}"),
    )


# A's daily returns are 0, +100%, -50%, +50% and -20%, starting on Wednesday. B has no valid bar on the second day.
BARS = [
    *make_bar_rows("A", [10.0, 20.0, 10.0, 15.0, 12.0]),
    *make_bar_rows("B", [5.0, 0.0, 5.0], 10),
    (20, "B", day(0), None, None, None, None, 4.0, None, LATER),
]
SIGNALS = [
    *make_signal_rows("A", "gbt", {0: 0.9, 1: 0.6, 3: 0.5}),
    *make_signal_rows("A", "forest", {1: 0.1, 2: 0.2, 4: 0.4}),
    *make_signal_rows("B", "gbt", {0: 0.3, 1: 0.9, 2: 0.8}),
]
# "good" scores 0.25 and "bad" scores -0.25.
STORIES = [
    make_story_row("A", "yahoo", "01 21:00:00", "good"),
    make_story_row("A", "finnhub", "01 21:00:00", "good", fetched="03 08:00"),
    make_story_row("A", "yahoo", "01 21:00:01", "Good."),
    make_story_row("A", "yahoo", "01 09:00", "news news", fetched="03 08:00"),
    make_story_row("A", "finnhub", "02 00:00", "bad"),
    make_story_row("A", "finnhub", "03 10:00", "good"),
    *(make_story_row("B", "yahoo", f"01 0{hour}:00", "bad") for hour in range(3)),
    make_story_row("B", "yahoo", "04 10:00", "news"),
]

# Maps each job name to (result filter, expected rows).
EXPECTED = {
    "signal_accuracy": (
        "true",
        [
            ("A", "gbt", 3, 1, 1, 1, 0, 2 / 3),
            ("A", "forest", 3, 0, 0, 2, 1, 2 / 3),
            ("B", "gbt", 2, 0, 1, 0, 1, 0),
        ],
    ),
    "best_model": ("true", [("A", "gbt", 3, 2 / 3, 2), ("B", "gbt", 2, 0, 1)]),
    "backtest_signals": (
        "true",
        [("A", "gbt", 4, 2, 0), ("A", "forest", 4, 0, 0), ("B", "gbt", 2, 0, 0)],
    ),
    "equity_curve": (
        "ticker = 'A' and (model_type = 'gbt' or trade_date = date'2025-01-02')",
        [
            ("A", "forest", day(1), 1.0, 0, 0.0, 1.0),
            ("A", "gbt", day(0), 0.0, 0, 0.0, 1.0),
            ("A", "gbt", day(1), 1.0, 1, 1.0, 2.0),
            ("A", "gbt", day(2), -0.5, 1, -0.5, 1.0),
            ("A", "gbt", day(3), 0.5, 0, 0.0, 1.0),
        ],
    ),
    "threshold_sweep": (
        "model_type = 'gbt' and threshold_pct in (30, 60)",
        [("gbt", 30, 2, 2, 0.0, 0.0, 0.0), ("gbt", 60, 2, 1, 0.5, 0.0, 1.0)],
    ),
    "backtest_risk_report": (
        "model_type = 'gbt'",
        [
            ("A", "gbt", 0.0, 0.5, 0.5, stdev([0, 1, -0.5, 0]), 1),
            ("B", "gbt", 0.0, 0.25, 0.0, 0.0, 0),
        ],
    ),
    "portfolio_equity": (
        "model_type = 'gbt' and n_long > 0",
        [
            ("gbt", day(1), 1, 1, 1.0, 1.0, 2.0, 2.0),
            ("gbt", day(2), 2, 1, -0.25, -0.125, 1.5, 1.75),
        ],
    ),
    "select_then_backtest": (
        "true",
        [("A", day(4), "gbt", 2 / 3, 0, 0.0), ("B", day(2), "gbt", 0.0, 0, 0.0)],
    ),
    "sentiment_as_of_close": (
        "n_stories > 0",
        [
            ("A", day(0), 1, 0.25),
            ("A", day(1), 2, 0.0),
            ("A", day(2), 2, 0.125),
            ("B", day(0), 3, -0.25),
        ],
    ),
    "sentiment_return_correlation": (
        "ticker = 'A' and bars_ahead in (0, 1)",
        [
            ("A", 0, 2, None),
            ("A", 1, 3, correlation([1 / 6, -0.25, 0.25], [1, -0.5, 0.5])),
        ],
    ),
    "returns_by_sentiment_label": (
        "true",
        [
            ("positive", 1, 2, 0.75, 1.0),
            ("negative", 1, 2, -0.125, 0.5),
            ("no_news", 1, 1, -0.2, 0.0),
        ],
    ),
    "provider_comparison": (
        "true",
        [("yahoo", 7, 6, 1, 2, -0.25 / 7), ("finnhub", 3, 2, 0, 1, 0.25 / 3)],
    ),
    "daily_sentiment_leaders": (
        "place = 1",
        [(day(0), "best", 1, "A", 3, 1 / 6), (day(0), "worst", 1, "B", 3, -0.25)],
    ),
    "lexicon_coverage": (
        "true",
        [
            ("good", "valence", 4, 4, 1),
            ("bad", "valence", 4, 4, 2),
            ("not", "negator", 0, 0, 0),
            ("news", None, 3, 2, 2),
        ],
    ),
    "news_coverage": ("true", [("A", 5, 5, 3, 0, 0), ("B", 2, 4, 1, 1, 1)]),
    "news_date_range": (
        "true",
        [
            (1, 5, 4, utc_timestamp("2025-01-01 09:00"), utc_timestamp("2025-01-02")),
            (2, 0, 0, None, None),
        ],
    ),
    "news_dedup": (
        "n_copies > 1",
        [("A", utc_timestamp("2025-01-01 21:00"), "good", 0, "yahoo", 2)],
    ),
    "news_ticker_match": (
        "true",
        [(1, "A", None, False, True), (2, "B", LATER, True, False)],
    ),
    "indicator_screen": (
        "ticker != 'A'",
        [
            ("B", day(2), 5.0, None, 2 / 13 - 2 / 27, None, None, day(0), -0.25),
            ("C", *[None] * 8),
        ],
    ),
    "price_history_audit": (
        "true",
        [("A", 5, 0, 5, day(0), day(4), 0, 0), ("B", 4, 1, 2, day(0), day(2), 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_landing_tables(
        tmp_path_factory.mktemp("tiny"),
        watchlist=[(ticker, None) for ticker in "ABC"],
        lexicon=[
            ("good", "valence", 1.0),
            ("bad", "valence", -1.0),
            ("not", "negator", -0.74),
        ],
        price_bars=BARS,
        model_signals=[(n, *row) for n, row in enumerate(SIGNALS)],
        headlines=[(n, *row) for n, row in enumerate(STORIES)],
        run_requests=[
            (1, "A", None, day(1), None, None, LATER),
            (2, "A", day(2), day(0), None, None, LATER),
        ],
        wire_articles=[
            (1, None, "EN", "(a): B.X and BB", None, LATER),
            (2, LATER, "de", "A", [" b ", None], LATER),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_manually_calculated_rows(spark, tiny_dir, name):
    condition, expected_rows = EXPECTED[name]
    assert_results_equal(
        getattr(jobs, name)(spark, tiny_dir).filter(condition), expected_rows
    )

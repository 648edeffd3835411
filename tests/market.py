"""Synthetic market data with a known signal: prices follow the day's headline sentiment 90% of the time."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import LEXICON, utc_timestamp, make_bar_rows

BAR_COUNTS = {
    "AAA": 120,
    "BBB": 120,
    "CCC": 120,
    "DDD": 120,
    "TWELVE": 12,
    "ELEVEN": 11,
    "ONE": 1,
}


def _build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    bars, headlines, responses = [], [], []
    for ticker, n_bars in BAR_COUNTS.items():
        prices, items = [rng.uniform(1, 500)], []
        for n in range(n_bars):
            sentiment = rng.choice([1, -1])
            text = "good" if sentiment > 0 else "bad"
            published_at = utc_timestamp("2025-01-01 12:00") + timedelta(days=n)
            headlines.append(
                (len(headlines), ticker, "yahoo", published_at, text, published_at)
            )
            items.append(
                {"providerPublishTime": int(published_at.timestamp()), "title": text}
            )
            direction = sentiment if rng.random() < 0.9 else -sentiment
            prices.append(prices[-1] * (1 + direction * rng.uniform(0.001, 0.02)))
        bars += make_bar_rows(ticker, prices[:n_bars], len(bars))
        if ticker != "DDD":
            responses.append(
                (
                    len(responses),
                    ticker,
                    "yahoo",
                    json.dumps(items),
                    utc_timestamp("2025-09-01"),
                )
            )
    return {
        "watchlist": [(ticker, None) for ticker in BAR_COUNTS if ticker != "CCC"],
        "lexicon": LEXICON,
        "price_bars": bars,
        "headlines": headlines,
        "news_responses": responses,
    }


TABLES = _build_tables()

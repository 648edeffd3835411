"""Small landing tables covering edge cases. All names, texts and malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

from tests.support import LEXICON, utc_timestamp, make_bar_rows, day

NAN, INF = float("nan"), float("inf")
EARLY = utc_timestamp("2025-03-01")
LATE = utc_timestamp("2025-10-01")

OSCILLATING_PRICES = [100 + 7 * (n * n % 11) - n / 3 for n in range(40)]

PRICE_BARS = [
    *[
        (*row[:-1], EARLY)
        for row in make_bar_rows("AAA", OSCILLATING_PRICES)
        if row[2] not in (day(3), day(4), day(20))
    ],
    *make_bar_rows("FLAT", [0.1] * 25, 100),
    *make_bar_rows("ONE", [5.0], 200),
    *make_bar_rows("aaa", [1.0, 2.0], 210),
    *make_bar_rows("B.B", [20_000.0 + n for n in range(16)], 300),
    *[(400, "AAA", day(1), 1.0, INF, -INF, NAN, 77.0, 2**40, LATE)] * 3,
    (401, "AAA", day(2), 1.0, 1.0, 1.0, 1.0, 66.0, None, EARLY),
    (402, "AAA", day(5), 1.0, 1.0, 1.0, 1.0, 55.0, 1, EARLY - timedelta(days=1)),
    (403, "AAA", day(20), None, None, None, None, 90.0, 1, LATE),
    *[
        (410 + n, "AAA", day(6), 1.0, 1.0, 1.0, 1.0, price, 1, LATE)
        for n, price in enumerate([None, NAN, INF, 0.0, -1.0])
    ],
    (420, "VOID", day(50), 1.0, 1.0, 1.0, 1.0, NAN, 1, LATE),
]

TEXTS = [
    "Results are good",
    "Results are good ",
    "results are GOOD!!!!!!",
    "RESULTS ARE GOOD??",
    "Not very, very bad????",
    "good poor!",
    "Sales good, BUT outlook bad but... good",
    "don't\tfeel\n(good)\r\n\x0bwrite-off\x0cbarely --- bad",
    "don’t good good ÉCLAT éclat",
    "x " * 6000 + "bad",
    " ",
    "",
    None,
]

HEADLINES = [
    *[
        (n, "AAA", "yahoo", utc_timestamp("2025-01-02 10:00"), text, EARLY)
        for n, text in enumerate(TEXTS)
    ],
    *[
        (
            20 + n,
            "AAA",
            "finnhub",
            utc_timestamp("2025-01-01") + timedelta(days=n),
            text,
            utc_timestamp("2024-12-01"),
        )
        for n, text in enumerate(TEXTS)
    ],
    *[(40, "AAA", "twitter", utc_timestamp("2025-01-02 10:00"), TEXTS[0], EARLY)] * 2,
    (41, "AAA", "all", utc_timestamp("2025-01-02 10:00"), TEXTS[0], LATE),
    (42, "AAA", "zine", utc_timestamp("2025-01-02 10:00:01"), TEXTS[0], LATE),
    (43, "AAA", "Yahoo", utc_timestamp("2025-01-02 10:00:01"), TEXTS[0], LATE),
    (44, "AAA", "yahoo", utc_timestamp("2025-01-01"), TEXTS[0], LATE),
    (
        45,
        "AAA",
        "yahoo",
        utc_timestamp("2025-01-03 21:00"),
        "bad",
        utc_timestamp("2025-01-03 20:00"),
    ),
    (
        46,
        "AAA",
        "yahoo",
        utc_timestamp("2025-01-03 20:00"),
        "bad",
        utc_timestamp("2025-01-03 21:00:00.000001"),
    ),
    (
        47,
        "AAA",
        "yahoo",
        utc_timestamp("2024-12-31 22:00"),
        "bad",
        utc_timestamp("2024-12-31 23:00"),
    ),
    (
        48,
        "AAA",
        "yahoo",
        utc_timestamp("1969-12-31 23:59:59.5"),
        "bad",
        utc_timestamp("2025-01-09"),
    ),
    (49, "AAA", "yahoo", None, "bad", EARLY),
    (50, "NEWS", "yahoo", utc_timestamp("2025-01-04 23:59:59.999999"), "bad", EARLY),
    *[
        (60 + n, "FLAT", "yahoo", utc_timestamp(f"2025-01-07 0{n}:00"), "good", EARLY)
        for n in range(3)
    ],
    *[
        (70 + n, "B.B", "yahoo", utc_timestamp(f"2025-01-07 0{n}:00"), "good", EARLY)
        for n in range(3)
    ],
    *[
        (80 + n, "ONE", "yahoo", utc_timestamp(f"2025-01-07 0{n}:00"), "good", EARLY)
        for n in range(7)
    ],
]

CSV_TEXTS = [
    "Date,Adj Close_AAA,Close_AAA,Volume_AAA\n2025-01-02,1.5,,12.9\n\n2025-01-02,1.5,,12.9\n2025-02-30,1,1,1",
    "Volume,Adj Close,Date,Adj Close_AAA,Date\r\n9223372036854775807,2,2025-08-29 00:00:00-04:00,3,x\r\n",
    f"Date,Adj Close,Volume\n2025-01-01,inf,{2**63}\n2025-08-30,1,1\n2025-01-03,NaN,1e3\n2025-01-04",
    "Date,Adj Close_B_C,Adj Close_AAA,Open_B_C,Open_ZZZ\n2025-03-03,-,null,-4e-1,5\n2025-3-4,1,1,1,1\n,,",
    "Date,Adj Close_OTHER\n2025-01-02,1",
    "date,Adj Close\n2025-01-02,1",
    "Date,Adj Close",
    "Too many requests",
    "\nDate,Adj Close",
    "",
    None,
]

JANUARY_2 = 1_735_826_400
MALFORMED_ITEMS = [
    "error",
    None,
    7,
    [],
    json.dumps({"title": "in a string", "providerPublishTime": JANUARY_2}),
]
EPOCHS = [
    JANUARY_2,
    1_735_689_600,
    1_735_689_599,
    1_756_512_000,
    1_756_512_001,
    0,
    -5,
    10**18,
    10**25,
]
BAD_EPOCHS = [str(JANUARY_2), JANUARY_2 + 0.5, None, True]
TIMES = [
    "2025-01-02T14:00:00Z",
    "2025-01-02T19:30:00.000+05:30",
    "2025-01-02T14:00:00",
    "Thu, 02 Jan 2025 10:00:00 -0400",
    "2025-08-29T20:00:01-04:00",
    "2025-02-30T10:00:00Z",
    "2025",
    "now",
    "",
    None,
]

PAYLOADS = [
    (
        "yahoo",
        [
            *MALFORMED_ITEMS,
            *[{"providerPublishTime": t, "title": "good"} for t in EPOCHS + BAD_EPOCHS],
        ],
    ),
    (
        "yahoo",
        [{"providerPublishTime": JANUARY_2 + n, "title": " "} for n in range(103)],
    ),
    (
        "finnhub",
        [
            None,
            *[
                {"datetime": JANUARY_2, "headline": "good" * (n % 4)}
                for n in range(101)
            ],
        ],
    ),
    (
        "newsapi",
        {
            "articles": [
                *MALFORMED_ITEMS,
                *[{"publishedAt": t, "title": "good"} for t in TIMES],
            ]
        },
    ),
    (
        "benzinga",
        {"articles": [{"created": t, "title": "éclat \U0001f525"} for t in TIMES]},
    ),
    (
        "benzinga",
        {
            "articles": [
                {"created": TIMES[3], "channel": {"title": "nested"}, "Title": "x"}
            ]
        },
    ),
    (
        "twitter",
        {
            "data": [
                {},
                *[
                    {"created_at": t, "text": x}
                    for t in TIMES
                    for x in ("", None, "bad")
                ],
            ]
        },
    ),
    ("twitter", {"data": {"text": "no array"}}),
    ("twitter", {"data": []}),
    ("newsapi", ["error"]),
    ("yahoo", {"articles": []}),
    ("yahoo", None),
    ("Yahoo", []),
]
RAW_PAYLOADS = [
    *[(provider, json.dumps(payload)) for provider, payload in PAYLOADS],
    *[
        ("yahoo", text)
        for text in (None, "", " ", "[", "<html>", "[] junk", "[]}", "['a']", "[1],[2]")
    ],
]
NEWS_RESPONSES = [
    (n, "AAA", *response, EARLY) for n, response in enumerate(RAW_PAYLOADS)
]

POST_BODIES = [
    "$aaa. good ($AAA) $AAAA $AAA.B US$AAA AAA $12.5",
    "$B.B..., $FLAT$ONE $$ONE é$flat bad",
    "$ $. nothing",
    None,
]
SOCIAL_POSTS = [
    (
        n,
        utc_timestamp("2025-01-31 18:00") + timedelta(hours=3 * n),
        lang,
        retweet,
        body,
        EARLY,
    )
    for n, (body, lang, retweet) in enumerate(
        (body, lang, retweet)
        for body in POST_BODIES
        for lang, retweet in (
            ("en", False),
            ("EN", None),
            ("en", True),
            ("de", False),
            (None, False),
        )
    )
]

WIRE_ARTICLES = [
    *[
        (
            1,
            EARLY,
            "En",
            "(AAA) and ...b.b. but FLATS, ONE.X",
            [" aaa ", "AAA", None, "\tONE"],
            EARLY,
        )
    ]
    * 2,
    (2, None, "de", "FLAT", ["one", "ıdle"], EARLY),
    (3, EARLY, None, "FLAT", None, EARLY),
    (4, EARLY, "en", None, [], EARLY),
    (5, EARLY, "en", "flat:", None, EARLY),
]

MODEL_SIGNALS = [
    *[
        (
            100 * model_idx + n,
            "AAA",
            model_type,
            day(n),
            (n * (model_idx + 3) % 21) / 20,
            EARLY,
        )
        for model_idx, model_type in enumerate(["gbt", "sequence", "Zeta", "alpha"])
        for n in range(3 * model_idx, 45 - 4 * model_idx)
        if n % 7 != model_idx
    ],
    *[(500, "AAA", "gbt", day(1), 0.9, EARLY)] * 2,
    *[
        (510 + n, "AAA", "gbt", day(2), p, LATE)
        for n, p in enumerate([None, NAN, 1.5, -0.1])
    ],
    *[
        (520 + n, "ONE", name, day(0), 0.9, EARLY)
        for n, name in enumerate(["b", "a", "B"])
    ],
    *[
        (530 + n, "FLAT", name, day(n), 0.5, EARLY)
        for n, name in enumerate(["x", "forest", "gbt"])
    ],
    (540, "NONE", "gbt", day(0), 0.9, EARLY),
]

RUN_REQUESTS = [
    (1, "AAA", None, None, None, None, LATE),
    (2, "AAA", None, None, "auto", True, LATE),
    (3, "AAA", day(1), day(5), "sequence", True, LATE),
    (4, "AAA", day(9), day(2), "gbt", True, LATE),
    (5, "AAA", day(1), day(1), "gbt ", True, LATE),
    (6, "aaa", date.min, date.max, "forest", False, LATE),
    (7, "NONE", None, None, "svm", True, LATE),
    (8, "ONE", None, None, None, True, LATE),
    (9, "FLAT", day(0), day(12), "sequence", True, LATE),
    (10, "FLAT", day(0), day(11), "sequence", True, LATE),
]

TABLES = {
    "watchlist": [
        (ticker, None)
        for ticker in ("AAA", "aaa", "B.B", "FLAT", "ONE", "IDLE", "VOID")
    ],
    "lexicon": LEXICON,
    "price_bars": PRICE_BARS,
    "price_files": [(n, "AAA", text, EARLY) for n, text in enumerate(CSV_TEXTS)],
    "news_responses": [
        *NEWS_RESPONSES,
        *NEWS_RESPONSES[::3],
        (99, "VOID", *RAW_PAYLOADS[0], EARLY),
    ],
    "headlines": HEADLINES,
    "social_posts": [
        *SOCIAL_POSTS,
        SOCIAL_POSTS[0],
        (99, None, "en", False, "$ONE", EARLY),
    ],
    "wire_articles": WIRE_ARTICLES,
    "model_signals": MODEL_SIGNALS,
    "run_requests": RUN_REQUESTS,
}

import random
from fnmatch import fnmatchcase

import pytest

from tests.llm.corpus import (
    extra_columns_preserved,
    get_physical_plan,
    with_extra_columns,
    write_table,
)
from tests.support import assert_results_equal, make_dataframe, to_sorted_rows
from tickertone.llm.queries import SITE_RULES, url_verdicts
from tickertone.llm.url_filters import (
    find_candidate_rules,
    apply_url_rules,
    build_site_rules,
    build_wildcard_rules,
)

URL_SCHEMA = "page_id long, url string"
SITE_RULE_SCHEMA = "host string, path string, verdict string"
PATTERN_RULE_SCHEMA = "pattern string, verdict string"


def test_applies_site_rules(spark):
    expected_by_url = {
        "https://A.Example.NET/en/1?q=/de/#x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "https://planet/x.net/": ("planet", "/x.net/", None, "allow"),
        "https://examplexcom/de/": ("examplexcom", "/de/", None, "allow"),
        "x://É\n.example.com/de/http://org/fr/": (
            "É\n.example.com",
            "/de/http://org/fr/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/"
        + "a/" * 200_000: ("org", "/fr/" + "a/" * 200_000, "org/fr/", "allow"),
        "http://any.test": ("any.test", "", "any.test", "block"),
        "http://any.tests": ("any.tests", "", None, "allow"),
        "http://odd.test/a+(b)*cd": (
            "odd.test",
            "/a+(b)*cd",
            "odd.test/a+(b)*c",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("ANY.test", None, "allow"),
        ("any.test", "", "block"),
        ("odd.test", "/a+(b)*c", "block"),
    ]
    rules = build_site_rules(
        make_dataframe(
            spark,
            [
                *SITE_RULES,
                *SITE_RULES,
                *extra_rules,
                (None, "/", "block"),
                ("planet", "/", None),
            ],
            SITE_RULE_SCHEMA,
        )
    )
    rows = [*enumerate(expected_by_url), *[(None, "https://example.net/EN/1")] * 2]
    result_df = apply_url_rules(
        with_extra_columns(
            make_dataframe(spark, rows, URL_SCHEMA),
            "url_key",
            "token",
            "subject",
            "rule",
            "host",
        ),
        rules,
    )
    assert_results_equal(
        result_df.select("page_id", "host", "path", "rule", "verdict"),
        [(n, *expected_by_url[url]) for n, url in rows],
    )
    assert extra_columns_preserved(result_df, "url_key", "token", "subject")
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_indexed_rule_lookup_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    url_parts = ["ad", "ads", "x", "shop", "1"]
    urls = [
        "{}.{}.test/{}/{}-{}".format(*rng.choices(url_parts, k=5)) for _ in range(400)
    ]
    patterns = {("*a*a*a*", "allow"), ("*.test/*", "allow"), ("**d*1", "block")}
    for url in urls[:120]:
        a, b, c, d = sorted(rng.choices(range(len(url) + 1), k=4))
        patterns.add(
            (f"{url[:a]}*{url[b:c]}*{url[d:]}", rng.choice(["allow", "block"]))
        )
    expected = [
        (
            n,
            *max(
                (len(rule), verdict, rule)
                for rule, verdict in patterns
                if fnmatchcase(url, rule)
            )[1:],
        )
        for n, url in enumerate(urls)
    ]
    pages_df = make_dataframe(
        spark, [(n, f"http://{url}") for n, url in enumerate(urls)], URL_SCHEMA
    )
    rules = build_wildcard_rules(make_dataframe(spark, patterns, PATTERN_RULE_SCHEMA))
    result_df = apply_url_rules(
        pages_df, rules, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_results_equal(result_df.select("page_id", "verdict", "rule"), expected)


def test_rules_are_indexed_only_by_rarest_token(spark):
    rules = build_site_rules(
        make_dataframe(
            spark,
            [(f"site{n}.example.com", "/en/", "block") for n in range(200)],
            SITE_RULE_SCHEMA,
        )
    )
    urls_df = make_dataframe(
        spark,
        [(n, f"site{n}.example.com/en/") for n in range(100)],
        "id long, subject string",
    )
    candidates = to_sorted_rows(
        find_candidate_rules(urls_df, rules).select("subject", "rule")
    )
    assert len(candidates) == 100 and all(url == rule for url, rule in candidates)


def test_job_gives_site_rules_precedence_over_wildcard_rules(spark, tmp_path):
    expected_by_url = {
        "https://spam-farm.example.org/en/1": (None, "block", "spam-*"),
        "https://spam-farm.example.org/fr/1": ("org/fr/", "allow", "spam-*"),
        "https://shop.test/ads/checkout/?a": (None, "block", "*/checkout/*"),
        "https://shop.test/roads/1": (None, "allow", None),
        "https://a.net/": ("net/", "block", None),
        None: (None, "allow", None),
    }
    result_df = url_verdicts(
        spark, write_table(tmp_path, "pages", enumerate(expected_by_url), URL_SCHEMA)
    )
    assert_results_equal(
        result_df.drop("host", "path"),
        [(n, *expected) for n, expected in enumerate(expected_by_url.values())],
    )


def test_handles_empty_url_and_rule_tables(spark):
    assert (
        apply_url_rules(
            make_dataframe(spark, [], URL_SCHEMA),
            build_site_rules(make_dataframe(spark, SITE_RULES, SITE_RULE_SCHEMA)),
        ).collect()
        == []
    )
    result_df = apply_url_rules(
        make_dataframe(spark, [(1, "a://b/c")], URL_SCHEMA),
        build_site_rules(make_dataframe(spark, [], SITE_RULE_SCHEMA)),
        default="block",
    )
    assert to_sorted_rows(result_df) == [(1, "a://b/c", "b", "/c", None, "block")]

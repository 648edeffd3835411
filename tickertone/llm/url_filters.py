"""Allow or block URLs by pattern rules, with built-in functions only.

Each rule is indexed under one literal token that every URL it fits must contain: the one that is
rarest among the URLs at hand. A URL's tokens fetch its candidate rules, and only these run their
regular expressions, so the work per URL hardly grows with the number of rules.

Rules are matched against a URL's host followed by its path. Build them with ``site_rules`` and
``wildcard_rules``, and unite the two as you need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.addresses import url_host, url_path
from tickertone.llm.frames import ascii_lower, unique_column_name
from tickertone.session import materialize, task_count

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_RULE = 100

TOKEN_PATTERN = "[A-Za-z0-9]+"
# Beside a wildcard, a run of letters may be only part of the URL's token.
WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Every URL has this token. Rules without a whole token of their own are filed under it.
ANY_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Rules from rows of ``host``, ``path`` and ``verdict``, named like ``example.net/en/``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's. A null path is
    empty and fits all paths. A row without a host or a verdict is no rule.
    """
    host = F.nullif(ascii_lower(F.col("host")), F.lit(""))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/])"),
        _escape_regex(path),
    )
    outline = F.concat(host, F.lit("/"), path, F.lit("*"))
    return _rules(sites, F.concat(host, path), regex, outline)


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Rules from rows of ``pattern`` and ``verdict``, such as ``*casino*.com/*`` or ``*/ads/*.gif``.

    A pattern must cover the whole lower-case host and the path, and ``*`` stands for any characters.
    A row with a null is no rule.
    """
    # Between two wildcards the first occurrence is as good as any, so the search never backtracks.
    settled = F.regexp_replace(
        _escape_regex(F.col("pattern"), but="*"), r"\*([^*]*)(?=\*)", "(?>.{0,}?$1)"
    )
    regex = F.concat(
        F.lit(r"(?s)\A"), F.replace(settled, F.lit("*"), F.lit(".*")), F.lit(r"\z")
    )
    return _rules(patterns, F.col("pattern"), regex, F.col("pattern"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the ``rule`` that decides it, if any, and its ``verdict``.

    All rows and columns stay. The longest fitting rule wins; among equally long ones ``BLOCK`` wins,
    and then the rule that sorts last. A URL that no rule fits gets the ``default``. A null URL, or one
    without ``://``, has an empty host and path. Repeated rules count once, and ids may be null or repeated.
    """
    key = unique_column_name(pages, "url_key")
    parsed = pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    keyed = parsed.withColumn(
        key,
        F.struct(F.col(id_col).alias("id"), F.concat("host", "path").alias("subject")),
    )
    candidates = find_candidate_rules(
        keyed.select(f"{key}.*"), rules, max_broadcast_bytes
    )
    winners = (
        candidates.filter(F.regexp_like("subject", "regex"))
        .groupBy(F.struct("id", "subject").alias(key))
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner"))
        .select(key, "winner.rule", "winner.verdict")
    )
    judged = keyed.drop("rule", "verdict").join(winners, key, "left").drop(key)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def find_candidate_rules(
    urls: DataFrame, rules: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Each URL (``id``, ``subject``) with each rule that is indexed under one of its tokens.

    Rules of up to ``max_broadcast_bytes`` are broadcast. Beyond that the index is joined, and a token
    that is too frequent for one task is split over as many salts as it needs.
    """
    rules = materialize(rules.distinct(), "url-rules")
    n_bytes = F.octet_length(
        F.concat("rule", "rule", "regex", "verdict")
    ) + BYTES_PER_RULE * F.size("tokens")
    small = (rules.agg(F.sum(n_bytes)).first()[0] or 0) <= max_broadcast_bytes

    own_tokens = F.array_distinct(
        F.regexp_extract_all("subject", F.lit(TOKEN_PATTERN), 0)
    )
    url_tokens = urls.withColumn(
        "token", F.explode(F.array_append(own_tokens, ANY_TOKEN))
    )
    rule_tokens = rules.select(
        "rule", "verdict", "regex", F.explode("tokens").alias("token")
    )
    counted = (
        url_tokens.join(F.broadcast(rule_tokens.select("token")), "token", "left_semi")
        if small
        else url_tokens
    )
    rarest = (
        rule_tokens.join(
            counted.groupBy("token").agg(F.count("*").alias("urls")), "token", "left"
        )
        .groupBy("rule", "verdict", "regex")
        .agg(
            F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias(
                "entry"
            )
        )
        .select("rule", "verdict", "regex", "entry.*")
    )
    index = materialize(rarest.filter(F.col("urls") > 0), "url-rule-index")
    if small:
        return url_tokens.join(F.broadcast(index.drop("urls")), "token")
    return _salted_join(url_tokens, index)


def _salted_join(url_tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Fewer tokens than there are tasks can each exceed a task's share, which bounds their broadcast."""
    tokens = index.select("token", "urls").distinct()
    share = (tokens.agg(F.sum("urls")).first()[0] or 0) // task_count(
        index.sparkSession
    ) + 1
    hot = tokens.filter(F.col("urls") > share).select(
        "token", F.ceil(F.col("urls") / share).alias("salts")
    )
    salts = F.coalesce("salts", F.lit(1))

    def salted(frame: DataFrame, salt: Column) -> DataFrame:
        return (
            frame.join(F.broadcast(hot), "token", "left")
            .withColumn("salt", salt)
            .drop("salts", "urls")
        )

    spread = salted(url_tokens, F.pmod(F.xxhash64("id", "subject"), salts))
    return spread.join(
        salted(index, F.explode(F.sequence(F.lit(0), salts - 1))), ["token", "salt"]
    ).drop("salt")


def _rules(
    source: DataFrame, name: Column, regex: Column, outline: Column
) -> DataFrame:
    """``outline`` is the rule's literal text, with ``*`` wherever a URL may go on."""
    whole = F.array_distinct(
        F.regexp_extract_all(outline, F.lit(WHOLE_TOKEN_PATTERN), 0)
    )
    tokens = F.when(F.size(whole) > 0, whole).otherwise(F.array(F.lit(ANY_TOKEN)))
    return source.select(
        name.alias("rule"), "verdict", regex.alias("regex"), tokens.alias("tokens")
    ).dropna()


def _escape_regex(text: Column, but: str = "") -> Column:
    """A regular expression that matches just this text."""
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^/{but}]]", r"\\$0")

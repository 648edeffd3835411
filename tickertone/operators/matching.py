"""Match posts and articles to tickers.

Text is tokenized into candidate symbols, which are equi-joined to the watchlist. Spark broadcasts a
small watchlist. For a larger one, mentions are counted first and hot symbols are salted, so no single
task processes all rows of a hot symbol, with or without adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import ascii_upper, cashtags, is_english, symbol_words
from tickertone.operators.relational import skew_safe_join
from tickertone.session import materialize

# A watchlist of this size is well within Spark's default broadcast join threshold.
MAX_PLAIN_TICKERS = 100_000


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Return each watchlist ticker with the uppercase ``symbol`` used as the join key for text matching."""
    return watchlist.select("ticker", ascii_upper(F.col("ticker")).alias("symbol"))


def with_tickers(mentions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join ``mentions`` to the watchlist on ``symbol``, returning one row per mention and matching ``ticker``."""
    symbols = watched_symbols(watchlist)
    if watchlist.count() <= MAX_PLAIN_TICKERS:
        return mentions.join(symbols, "symbol")
    return skew_safe_join(materialize(mentions, "mentions"), symbols, "symbol")


def extract_cashtag_posts(posts: DataFrame) -> DataFrame:
    """Filter to English, non-retweet posts containing ``$`` and extract their cashtags into ``symbols``."""
    is_original = F.isnull("is_retweet") | ~F.col("is_retweet")
    candidate_posts = posts.filter(
        is_english(F.col("lang")) & is_original & F.col("body").contains("$")
    )
    return candidate_posts.withColumn(
        "symbols", F.transform(cashtags(F.col("body")), lambda tag: F.upper(tag))
    )


def cashtag_mentions(posts: DataFrame, *details: str) -> DataFrame:
    """Return one row per post and tagged ``symbol``, with ``n_mentions`` and any ``details`` columns."""
    return (
        extract_cashtag_posts(posts)
        .select("post_id", "created_at", *details, "symbols")
        .dropDuplicates(["post_id"])
        .select("post_id", "created_at", *details, F.explode("symbols").alias("symbol"))
        .groupBy("post_id", "created_at", *details, "symbol")
        .agg(F.count("*").cast("int").alias("n_mentions"))
    )


def match_posts(posts: DataFrame, watchlist: DataFrame, *details: str) -> DataFrame:
    """Return one row per post and watchlist ticker matched by cashtag, ignoring ASCII case."""
    matches = with_tickers(cashtag_mentions(posts, *details), watchlist)
    return matches.select("post_id", "ticker", "created_at", "n_mentions", *details)


def match_articles(
    articles: DataFrame, watchlist: DataFrame, *details: str
) -> DataFrame:
    """Return one row per article and watchlist ticker matched by symbol tag or by keyword in an English title."""

    def build_candidates(names: Column, is_tag: bool) -> Column:
        def build_candidate(name: Column) -> Column:
            return F.struct(name.alias("name"), F.lit(is_tag).alias("is_tag"))

        return F.transform(F.coalesce(names, F.array()), build_candidate)

    keywords = F.when(is_english(F.col("lang")), symbol_words(F.col("title")))
    candidates = F.concat(
        build_candidates(F.col("symbols"), is_tag=True),
        build_candidates(keywords, is_tag=False),
    )
    mentions = articles.select(
        "article_id", "published_at", *details, F.inline(candidates)
    )
    return (
        with_tickers(
            mentions.withColumn("symbol", ascii_upper(F.trim("name"))).drop("name"),
            watchlist,
        )
        .groupBy("article_id", "ticker", "published_at", *details)
        .agg(
            F.bool_or("is_tag").alias("by_symbol"),
            F.bool_or(~F.col("is_tag")).alias("by_keyword"),
        )
    )

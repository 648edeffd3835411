"""Jobs that match posts and articles to tickers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import utc_day
from tickertone.operators.matching import (
    cashtag_mentions,
    match_articles,
    match_posts,
    watched_symbols,
)
from tickertone.operators.stories import is_valid_story
from tickertone.plans.inputs import load_scorer
from tickertone.schemas import STORY_KEY
from tickertone.session import get_job_dir
from tickertone.sources.landing import read_table, get_stored_input_table


def cashtag_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match English posts to watchlist tickers by cashtag, excluding retweets."""
    posts = read_table(spark, data_dir, "social_posts")
    return match_posts(posts, read_table(spark, data_dir, "watchlist"))


def news_ticker_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match articles to watchlist tickers by tag or by a mention in an English title."""
    articles = read_table(spark, data_dir, "wire_articles")
    return match_articles(articles, read_table(spark, data_dir, "watchlist"))


def archive_news_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the archived articles and posts that match watchlist tickers into one deduplicated, scored feed.

    Deduplication prefers articles over posts, then the lowest id. The feed is stored as ``headlines``,
    so the sentiment and feature jobs read it when the directory has no landed headlines.
    """
    watchlist = read_table(spark, data_dir, "watchlist")
    articles = match_articles(
        read_table(spark, data_dir, "wire_articles"), watchlist, "title", "fetched_at"
    )
    posts = match_posts(
        read_table(spark, data_dir, "social_posts"), watchlist, "body", "fetched_at"
    )
    source_cols = ("source", "source_id", "fetched_at")
    matched_items = (
        articles.select(
            "ticker", "published_at", "title", F.lit("wire"), "article_id", "fetched_at"
        )
        .union(
            posts.select(
                "ticker", "created_at", "body", F.lit("social"), "post_id", "fetched_at"
            )
        )
        .toDF(*STORY_KEY, *source_cols)
    )
    preferred_source = F.min(
        F.struct((F.col("source") != "wire").alias("is_post"), *source_cols)
    ).alias("first")
    stories = (
        matched_items.filter(is_valid_story())
        .groupBy(*STORY_KEY)
        .agg(preferred_source)
        .select(*STORY_KEY, "first.*")
    )
    items = stories.drop("is_post").withColumns(
        {"item_id": F.xxhash64(*STORY_KEY), "provider": F.col("source")}
    )
    table = get_stored_input_table(
        spark, get_job_dir(spark, "archive_news_feed", out_dir), "headlines"
    )
    feed = table.replace(load_scorer(spark, data_dir).score(items))
    return feed.select(*STORY_KEY, "source", "source_id", "sentiment")


def approx_top_cashtags(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each month's most frequent cashtags as candidates for the watchlist.

    Symbols with at least ``share`` of the month's mentions are always returned; those below half of that never are.
    Counts come from a frequent-items sketch with an error below a tenth of ``share``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    mentions = cashtag_mentions(read_table(spark, data_dir, "social_posts")).filter(
        F.isnotnull("created_at") & F.col("symbol").rlike("^[A-Z]")
    )
    monthly_counts = mentions.groupBy(
        F.trunc(utc_day(F.col("created_at")), "month").alias("post_month")
    ).agg(
        F.count("*").alias("n_all"),
        F.expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked})").alias("top"),
    )
    top_symbols = (
        monthly_counts.select(
            "post_month", "n_all", F.inline("top").alias("symbol", "n_mentions")
        )
        .filter(F.col("n_mentions") >= 0.75 * share * F.col("n_all"))
        .drop("n_all")
    )
    watchlist_symbols = (
        watched_symbols(read_table(spark, data_dir, "watchlist"))
        .select("symbol")
        .distinct()
    )
    flagged_symbols = top_symbols.join(
        watchlist_symbols.withColumn("is_watched", F.lit(True)), "symbol", "left"
    )
    return flagged_symbols.select(*top_symbols.columns, "is_watched").fillna(False)

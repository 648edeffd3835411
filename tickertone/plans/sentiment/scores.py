"""Jobs that score headlines and aggregate their sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import mood_label
from tickertone.operators.scoring import summarize_token_usage
from tickertone.operators.stories import aggregate_daily_sentiment, deduplicate_stories
from tickertone.plans.inputs import (
    load_daily_sentiment,
    load_full_scorer,
    load_informal_scorer,
    load_scorer,
    filter_to_watchlist,
)
from tickertone.schemas import NEWS_DAY_KEY
from tickertone.sources.landing import read_table


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every collected headline from -1 to 1; a null headline scores 0."""
    items = (
        read_table(spark, data_dir, "headlines")
        .select("item_id", "headline")
        .distinct()
    )
    return load_scorer(spark, data_dir).score(items).drop("headline")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every collected headline positive, negative or neutral; a null headline gets a null label."""
    items = (
        read_table(spark, data_dir, "headlines")
        .select("item_id", "ticker", "headline")
        .distinct()
    )
    scored = load_scorer(spark, data_dir).score(items, fill=False).drop("headline")
    return scored.withColumn("label", mood_label(F.col("sentiment")))


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every collected headline with additional rules for emoji, emoticons, idioms and negation phrases."""
    items = (
        read_table(spark, data_dir, "headlines")
        .select("item_id", "headline")
        .distinct()
    )
    return load_full_scorer(spark, data_dir).score(items).drop("headline")


def forum_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the sentiment of deduplicated forum titles per ticker and UTC day, using the informal scorer."""
    titles = deduplicate_stories(read_table(spark, data_dir, "forum_headlines"))
    daily_df = aggregate_daily_sentiment(
        load_informal_scorer(spark, data_dir).score(titles)
    )
    return daily_df.select(
        *NEWS_DAY_KEY, "n_stories", "sentiment_avg", "n_positive", "n_negative"
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the sentiment of deduplicated stories per ticker and UTC day."""
    daily_df = load_daily_sentiment(spark, data_dir)
    return daily_df.select(
        *NEWS_DAY_KEY, "n_stories", "sentiment_avg", "n_positive", "n_negative"
    )


def daily_sentiment_leaders(
    spark: SparkSession, data_dir: str, top_n: int = 10, min_stories: int = 3
) -> DataFrame:
    """Rank the watchlist tickers with the highest and lowest mean sentiment for each day.

    Ties are broken by story count descending, then ticker ascending. Spark limits each partition to
    ``top_n`` rows per group before the shuffle, so no single task has to process all of a day's tickers.
    """
    daily_df = filter_to_watchlist(load_daily_sentiment(spark, data_dir), data_dir)
    exact_mean = F.col("points").cast("decimal(18,0)") / F.col("n_stories").cast(
        "decimal(19,0)"
    )
    sort_key = F.when(F.col("side") == "best", exact_mean).otherwise(-exact_mean)
    rank_window = Window.partitionBy("news_date", "side").orderBy(
        sort_key.desc(), F.desc("n_stories"), "ticker"
    )
    return (
        daily_df.filter(F.col("n_stories") >= min_stories)
        .withColumn("side", F.explode(F.lit(["best", "worst"])))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("news_date", "side", "place", "ticker", "n_stories", "sentiment_avg")
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headline tokens to find frequent out-of-vocabulary words and unused lexicon entries."""
    headlines = read_table(spark, data_dir, "headlines")
    return summarize_token_usage(headlines, read_table(spark, data_dir, "lexicon"))

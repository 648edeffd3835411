"""Jobs that process landed news provider responses.

Date ranges run from midnight UTC on ``start`` to midnight UTC on ``end``, both inclusive. ``cap`` is
the page size requested from the provider; both valid and invalid items count towards it. Responses
are deduplicated after parsing to avoid shuffling the raw payloads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.stories import select_first_copies, count_items_by_provider
from tickertone.plans.inputs import load_scorer
from tickertone.schemas import DEFAULT_END, DEFAULT_START, STORY_KEY
from tickertone.session import get_job_dir
from tickertone.sources.landing import read_table
from tickertone.sources.news_feeds import (
    ITEM_KEY,
    PAGE_SIZE,
    filter_delivered_items,
    parse_feed_items,
    filter_rejected_items,
    filter_story_items,
)
from tickertone.sources.tables import VersionedTable


def news_yahoo(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Return the Yahoo feed's dated headlines in a date range. This feed has no page size."""
    return _load_provider_items(spark, data_dir, "yahoo", start=start, end=end)


def news_newsapi(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    cap: int = PAGE_SIZE,
) -> DataFrame:
    """Return the NewsAPI feed's dated headlines in a date range, limited to one page per response."""
    return _load_provider_items(
        spark, data_dir, "newsapi", start=start, end=end, cap=cap
    )


def news_finnhub(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    cap: int = PAGE_SIZE,
) -> DataFrame:
    """Return the Finnhub feed's dated headlines in a date range, limited to one page per response."""
    return _load_provider_items(
        spark, data_dir, "finnhub", start=start, end=end, cap=cap
    )


def news_benzinga(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    cap: int = PAGE_SIZE,
) -> DataFrame:
    """Return the Benzinga feed's headlines in a date range, with their RFC 2822 timestamps converted to UTC."""
    return _load_provider_items(
        spark, data_dir, "benzinga", start=start, end=end, cap=cap
    )


def news_twitter(spark: SparkSession, data_dir: str, cap: int = PAGE_SIZE) -> DataFrame:
    """Return up to 100 posts per cashtag search, including posts without a timestamp or text."""
    return _load_provider_items(spark, data_dir, "twitter", cap=cap)


def _load_provider_items(
    spark: SparkSession, data_dir: str, provider: str, **parse_options: date | int
) -> DataFrame:
    responses = read_table(spark, data_dir, "news_responses").filter(
        F.col("provider") == provider
    )
    items = parse_feed_items(responses, providers=[provider], **parse_options)
    return filter_delivered_items(items).drop("provider").distinct()


def news_union(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Score all items delivered by the five feeds, keeping duplicate stories."""
    items = parse_feed_items(read_table(spark, data_dir, "news_responses"), start, end)
    return load_scorer(spark, data_dir).score(filter_delivered_items(items).distinct())


def combined_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Deduplicate, score and store the stories from all five feeds, keeping the first copy of each."""
    items = parse_feed_items(read_table(spark, data_dir, "news_responses"), start, end)
    stories = select_first_copies(filter_story_items(items), ITEM_KEY).select(
        *STORY_KEY, "provider", *ITEM_KEY
    )
    job_dir = get_job_dir(spark, "combined_news", out_dir)
    table = VersionedTable(spark, f"{job_dir}/combined_news", STORY_KEY)
    return table.replace(load_scorer(spark, data_dir).score(stories))


def response_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Quarantine responses and items that yield no story, with the rejection reason and raw text."""
    items = parse_feed_items(read_table(spark, data_dir, "news_responses"), start, end)
    job_dir = get_job_dir(spark, "response_rejects", out_dir)
    quarantine = VersionedTable(spark, f"{job_dir}/response_rejects", ITEM_KEY)
    quarantine.insert(filter_rejected_items(items).distinct())
    return quarantine.read().drop("raw")


def news_counts(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Count responses and articles by provider and watchlist ticker, with totals."""
    items = parse_feed_items(read_table(spark, data_dir, "news_responses"), start, end)
    distinct_items = items.select(
        *ITEM_KEY, "ticker", "provider", "delivered"
    ).distinct()
    return count_items_by_provider(
        distinct_items, read_table(spark, data_dir, "watchlist")
    )

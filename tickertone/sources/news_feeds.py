"""Parse the five news providers' landed JSON responses into timestamped headlines.

All providers are parsed in one pass without a shuffle, in both batch and streaming mode. Payloads are
parsed as variants, which preserve JSON types, so an invalid item does not affect the rest of its response.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import from_epoch_seconds, parse_time, utc_midnight
from tickertone.schemas import DEFAULT_END, DEFAULT_START, PROVIDERS

PAGE_SIZE = 100
WHOLE_RESPONSE_POS = -1
ITEM_KEY = ("response_id", "pos")
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class FeedSpec:
    """Response schema and item filtering rules for one provider.

    Items are read from ``items_field``, or from the response root if it is None. A ``capped`` feed keeps only
    the first page. A ``filtered`` feed keeps only items with non-empty text and a timestamp in range.
    """

    items_field: str | None
    time_field: str
    text_field: str
    epoch_times: bool = False
    capped: bool = True
    largest_cap: int | None = None
    filtered: bool = True

    def items(self, document: Column) -> Column:
        """Extract the response's item array, or null if there is no array at the expected path."""
        path = f"$[0].{self.items_field}" if self.items_field else "$[0]"
        return F.try_variant_get(document, path, "array<variant>")

    def fields(self, item: Column) -> Column:
        """Extract an item's ``time`` and ``text`` as a struct, or null if the item is not a JSON object."""
        schema = f"struct<{self.time_field}: variant, {self.text_field}: variant>"
        return F.try_variant_get(item, "$", schema).cast(
            "struct<time: variant, text: variant>"
        )

    def over_cap(self, pos: Column, cap: int) -> Column:
        """Return whether the item at ``pos`` is beyond the page size limit."""
        return pos >= min(cap, self.largest_cap or cap) if self.capped else F.lit(False)


# Each provider's JSON field names for the item array, timestamp and text.
FEED_SPECS = {
    "yahoo": FeedSpec(
        None, "providerPublishTime", "title", epoch_times=True, capped=False
    ),
    "newsapi": FeedSpec("articles", "publishedAt", "title"),
    "finnhub": FeedSpec(None, "datetime", "headline", epoch_times=True),
    "benzinga": FeedSpec("articles", "created", "title"),
    "twitter": FeedSpec(
        "data", "created_at", "text", largest_cap=PAGE_SIZE, filtered=False
    ),
}


def parse_feed_items(
    responses: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    cap: int = PAGE_SIZE,
    providers: Sequence[str] = PROVIDERS,
    details: Sequence[str] = (),
) -> DataFrame:
    """Parse responses into one row per item, with a rejection ``reason`` for items that are not valid stories.

    A response without items yields one row with ``pos`` -1. The date range runs from UTC midnight on
    ``start`` to UTC midnight on ``end``, inclusive. ``delivered`` flags the items that count as provider
    results: valid stories and, for an unfiltered feed, also items missing a timestamp or text.
    ``raw`` holds the item's JSON, or the whole payload of an invalid response. Responses are not deduplicated.
    ``details`` lists additional response columns to pass through.
    """
    case_by_provider = partial(_case_by_provider, providers)
    pos = F.col("pos")
    is_filtered = case_by_provider(lambda feed: feed.filtered)
    over_cap = case_by_provider(lambda feed: feed.over_cap(pos, cap))
    in_range = F.col("published_at").between(
        utc_midnight(F.lit(start)), utc_midnight(F.lit(end))
    )
    reason = (
        F.when(pos.isNull(), F.col("fault"))
        .when(over_cap, "over_cap")
        .when(~F.col("is_object"), "not_object")
        .when(
            F.isnull("headline") | (is_filtered & (F.col("headline") == "")),
            "no_headline",
        )
        .when(F.isnull("published_at"), "bad_time")
        .when(is_filtered & ~in_range, "out_of_range")
    )
    return _explode_items(_parse_responses(responses, providers), providers).select(
        "response_id",
        F.coalesce(pos, F.lit(WHOLE_RESPONSE_POS)).alias("pos"),
        "ticker",
        "provider",
        "published_at",
        "headline",
        reason.alias("reason"),
        (F.col("is_object") & ~over_cap & (~is_filtered | reason.isNull())).alias(
            "delivered"
        ),
        F.coalesce("faulty_payload", F.to_json("item")).alias("raw"),
        *details,
    )


def filter_delivered_items(items: DataFrame) -> DataFrame:
    """Return the ``parse_feed_items`` rows flagged as ``delivered``."""
    return items.filter("delivered").drop("reason", "delivered", "raw")


def filter_story_items(items: DataFrame) -> DataFrame:
    """Return the delivered ``parse_feed_items`` rows that have both a timestamp and a headline."""
    return filter_delivered_items(items).filter(
        F.isnotnull("published_at") & F.isnotnull("headline")
    )


def filter_rejected_items(items: DataFrame) -> DataFrame:
    """Return the rejected ``parse_feed_items`` rows with their rejection reason and raw text."""
    rejected = items.filter(F.isnotnull("reason"))
    return rejected.select(*ITEM_KEY, "ticker", "provider", "reason", "raw")


def _case_by_provider(
    providers: Sequence[str], rule: Callable[[FeedSpec], Column | bool]
) -> Column:
    """Build an expression that applies ``rule`` to the ``FeedSpec`` of each row's provider."""
    return F.coalesce(
        *[
            F.when(F.col("provider") == name, rule(FEED_SPECS[name]))
            for name in providers
        ]
    )


def _parse_responses(responses: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Parse each response into ``items``, or set ``fault`` and ``faulty_payload`` if it is invalid.

    The parser stops after the first JSON value. To detect leading or trailing content, the payload is
    wrapped in an array with its own hash as a sentinel, which must be parsed as the second element.
    Duplicate keys are valid JSON, but Spark only accepts them with a session setting, which is
    enabled here unless the caller has already set it.
    """
    if responses.sparkSession.conf.get(DUPLICATE_KEYS_SETTING, None) is None:
        responses.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    document = F.col("document")
    parsed = responses.withColumn("document", F.try_parse_json(wrapped)).withColumn(
        "items", _case_by_provider(providers, lambda feed: feed.items(document))
    )
    error_reason = (
        F.when(~F.col("provider").isin(*providers), "unknown_provider")
        .when(F.col("payload").isNull() | (F.col("payload") == ""), "empty")
        .when(
            ~F.try_variant_get(document, "$[1]", "string").eqNullSafe(sentinel),
            "malformed",
        )
        .when(F.col("items").isNull(), "no_items")
    )
    return _evaluate_once(parsed, fault=error_reason).withColumns(
        {
            "items": F.when(F.isnull("fault"), F.col("items")),
            "faulty_payload": F.when(F.isnotnull("fault"), F.col("payload")),
        }
    )


def _explode_items(responses: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Explode items and extract their timestamp and text; a response without items yields one row with null ``pos``."""
    items = responses.select(
        "*", F.posexplode_outer("items").alias("pos", "item")
    ).withColumn(
        "fields", _case_by_provider(providers, lambda feed: feed.fields(F.col("item")))
    )
    return _evaluate_once(
        items,
        is_object=F.isnotnull("fields"),
        published_at=_parse_timestamp(
            F.col("fields.time"),
            _case_by_provider(providers, lambda feed: feed.epoch_times),
        ),
        headline=F.when(
            _is_string(F.col("fields.text")), F.col("fields.text").try_cast("string")
        ),
    )


def _parse_timestamp(raw_time: Column, is_epoch: Column) -> Column:
    is_integer = F.schema_of_variant(raw_time).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$")
    from_epoch = F.when(is_integer, from_epoch_seconds(raw_time.try_cast("double")))
    return F.when(is_epoch, from_epoch).when(
        _is_string(raw_time), parse_time(raw_time.try_cast("string"))
    )


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown cannot re-evaluate them in each filter."""
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(row)))

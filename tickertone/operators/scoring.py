"""Score texts against a lexicon table of ``(token, kind, weight)``."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import CORE_RULES, ScoringRules
from tickertone.functions.text import join_phrases, lower_each, phrase_at, split_words
from tickertone.functions.values import bind
from tickertone.operators.relational import skew_safe_join

MAX_INLINE_TOKENS = 50_000
ENTRY_TYPE = "struct<valence: double, boost: double, negates: boolean, factor: double>"


class SentimentScorer:
    """Adds sentiment scores to DataFrames. Create one instance per lexicon and reuse it.

    A lexicon of up to ``max_inline_tokens`` entries is inlined in the query plan, so scoring is a
    projection with no shuffle. A larger lexicon is joined to the tokens, with the same result.
    For streaming input, score each micro-batch separately.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: ScoringRules = CORE_RULES,
        max_inline_tokens: int = MAX_INLINE_TOKENS,
    ) -> None:
        kind, weight = F.col("kind"), F.col("weight")
        entry = F.struct(
            F.when(kind == "valence", weight).alias("valence"),
            F.when(kind == "booster", weight).alias("boost"),
            (kind == "negator").alias("negates"),
            F.when(kind == "negator", weight).alias("factor"),
        )
        self._rules = rules
        self._entries = lexicon.select("token", entry.alias("entry"))
        self._buckets = _build_inline_buckets(self._entries, max_inline_tokens)

    def score(
        self, df: DataFrame, text_col: str = "headline", fill: bool = True
    ) -> DataFrame:
        """Add a ``sentiment`` score for ``text_col``. Null text scores 0, or null if ``fill`` is false."""
        text = F.col(text_col).cast("string")
        if fill:
            text = F.coalesce(text, F.lit(""))
        if self._buckets is None:
            return self._score_by_join(df, text)
        return df.withColumn("sentiment", self._apply_rules(text, self._inline_entry))

    def _inline_entry(self, token: Column) -> Column:
        bucket = self._buckets[F.pmod(F.hash(token), F.size(self._buckets))]
        return F.try_element_at(bucket, token)

    def _score_by_join(self, df: DataFrame, text: Column) -> DataFrame:
        """Join each distinct text's tokens to the lexicon and score it from the matching entries.

        Frequent tokens and heavily duplicated texts are hot keys, so both joins on them are skew-safe.
        """
        hashed_df = df.withColumn("_digest", F.sha2(text, 256))
        texts = hashed_df.select("_digest", text.alias("text")).distinct()
        tokens = F.array_distinct(
            bind(lower_each(self._rules.split(F.col("text"))), self._with_phrases)
        )
        entries_by_text = (
            skew_safe_join(
                texts.select("_digest", F.explode(tokens).alias("token")),
                self._entries,
                "token",
            )
            .groupBy("_digest")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("token", "entry"))).alias(
                    "entries"
                )
            )
        )
        score = self._apply_rules(
            F.col("text"), lambda token: F.try_element_at("entries", token)
        )
        scores = texts.join(entries_by_text, "_digest", "left").select(
            "_digest", score.alias("sentiment")
        )
        input_cols = [name for name in df.columns if name != "sentiment"]
        return skew_safe_join(
            hashed_df.drop("sentiment"), scores, "_digest", "left"
        ).select(*input_cols, "sentiment")

    def _with_phrases(self, tokens: Column) -> Column:
        """Return all lexicon lookup keys for a text: its tokens and their n-grams."""

        def build_ngrams(size: int) -> Column:
            return F.transform(tokens, lambda _, index: phrase_at(tokens, index, size))

        return F.concat(
            tokens, *map(build_ngrams, range(2, self._rules.phrase_words + 1))
        )

    def _apply_rules(
        self, text: Column, lookup_entry: Callable[[Column], Column]
    ) -> Column:
        def score_words(raw_words: Column) -> Column:
            def score_tokens(tokens: Column) -> Column:
                entries = F.transform(tokens, lookup_entry)
                return bind(
                    entries,
                    lambda bound_entries: self._rules.score(
                        text, raw_words, tokens, bound_entries
                    ),
                )

            return bind(lower_each(raw_words), score_tokens)

        def merge_phrases(raw_words: Column) -> Column:
            return join_phrases(
                raw_words,
                lambda phrase: lookup_entry(phrase).isNotNull(),
                self._rules.phrase_words,
            )

        words = self._rules.split(text)
        return bind(
            bind(words, merge_phrases) if self._rules.phrase_words > 1 else words,
            score_words,
        )


def _build_inline_buckets(entries: DataFrame, max_tokens: int) -> Column | None:
    """Return the lexicon as a constant column, or None if it has more than ``max_tokens`` entries.

    Spark map lookups are linear scans, so the tokens are hash-bucketed into many small maps.
    """
    rows = entries.withColumn("code", F.hash("token")).take(max_tokens + 1)
    if len(rows) > max_tokens:
        return None
    buckets: list[dict] = [{} for _ in range(len(rows) + 1)]
    for row in rows:
        buckets[row.code % len(buckets)][row.token] = row.entry.asDict()
    return F.from_json(F.lit(json.dumps(buckets)), f"array<map<string, {ENTRY_TYPE}>>")


def summarize_token_usage(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the kind and the occurrence, item and ticker counts of each headline or lexicon token."""
    items = headlines.select("item_id", "ticker", "headline").distinct()
    tokens = items.select(
        "ticker", lower_each(split_words(F.col("headline"))).alias("tokens")
    )
    # Append each item's distinct tokens to its token list to count occurrences and items without shuffling item ids.
    exploded_tokens = tokens.select(
        "ticker",
        F.size("tokens").alias("n_tokens"),
        F.concat("tokens", F.array_distinct("tokens")).alias("listed"),
    ).select("ticker", "n_tokens", F.posexplode_outer("listed").alias("place", "token"))
    is_occurrence = F.col("place") < F.col("n_tokens")
    usage = (
        exploded_tokens.filter(F.isnotnull("token"))
        .groupBy("token", "ticker")
        .agg(
            F.count_if(is_occurrence).alias("n_uses"),
            F.count_if(~is_occurrence).alias("n_items"),
        )
        .groupBy("token")
        .agg(
            F.sum("n_uses").alias("n_uses"),
            F.sum("n_items").alias("n_items"),
            F.count("*").alias("n_tickers"),
        )
    )
    return lexicon.select("token", "kind").join(usage, "token", "full").fillna(0)

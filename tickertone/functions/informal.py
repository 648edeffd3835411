"""The five sentiment heuristics, extended with special cases for informal text.

Emoji are replaced with their descriptions and emoticons keep their punctuation, so both are scored
if the lexicon covers them. Multi-word lexicon phrases can be treated as a single token, and each
negator has its own factor. A few common idioms override a word's valence, and fixed phrases
such as "never so", "without doubt" and "at least" are not treated as negations.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.sentiment import (
    BOOSTER_DECAY,
    CAPITALS_EMPHASIS,
    NEGATION_FACTOR,
    ScoringRules,
    array_sum,
    contrast_weight,
    is_all_caps,
    normalize,
    apply_caps_emphasis,
    text_style,
)
from tickertone.functions.values import bind
from tickertone.functions.vocabulary import hashed_lookup, trie_pattern

# Valence overrides for a lexicon word inside or immediately after an idiom.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Candidate idiom spans as inclusive (start, end) offsets from the word, in priority order.
IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))

# Two-word hedges and their weight, and the multiplier for "never so" and "never this".
HEDGES = ("just enough", "kind of", "sort of")
HEDGE_WEIGHT = -0.293
NEVER_SO_FACTOR = 1.25

# Unicode pictograph blocks as inclusive code point ranges.
EMOJI_BLOCKS = ((0x2600, 0x27BF), (0x1F300, 0x1F6FF), (0x1F900, 0x1FAFF))

PHRASE_WORDS = 3


def informal_rules(
    emoji_names: Mapping[str, str] | None = None, phrase_words: int = PHRASE_WORDS
) -> ScoringRules:
    """Build scoring rules for informal text. Emoji descriptions default to their Unicode names."""
    pictographs = (
        chr(code_point)
        for start, end in EMOJI_BLOCKS
        for code_point in range(start, end + 1)
    )
    names = emoji_names or {
        char: unicodedata.name(char, "").lower() for char in pictographs
    }
    return ScoringRules(
        lambda text: split_informal(replace_emoji_with_names(text, names)),
        informal_score,
        phrase_words,
    )


def replace_emoji_with_names(text: Column, names: Mapping[str, str]) -> Column:
    """Replace each emoji listed in ``names`` with its name, preferring the longest match."""
    emoji_pattern = trie_pattern(names)
    lookup_name = hashed_lookup(names, "string")

    def replace_emoji(raw_text: Column) -> Column:
        parts = F.split(F.regexp_replace(raw_text, emoji_pattern, " $0 "), " ")
        replaced = F.array_join(
            F.transform(parts, lambda part: F.coalesce(lookup_name(part), part)), " "
        )
        if any(map(str.isascii, names)):
            return replaced
        return F.when(
            F.octet_length(raw_text) > F.length(raw_text), replaced
        ).otherwise(raw_text)

    return bind(text, replace_emoji)


def split_informal(text: Column) -> Column:
    """Split on Unicode whitespace and strip outer punctuation, leaving short tokens intact for emoticons."""

    def strip_punctuation(token: Column) -> Column:
        stripped = F.btrim(token, F.lit(string.punctuation))
        return bind(
            stripped, lambda word: F.when(F.length(word) > 2, word).otherwise(token)
        )

    return F.transform(F.array_remove(F.split(text, r"(?U)\s"), ""), strip_punctuation)


def informal_score(
    text: Column, words: Column, tokens: Column, entries: Column
) -> Column:
    """Score ``text`` using the five heuristics and the informal special cases. Null text yields null."""

    def sum_valences(style: Column) -> Column:
        def score_token(entry: Column, index: Column) -> Column:
            valence = _contextual_valence(
                words, tokens, entries, index, style["mixed_case"]
            )
            weighted = valence * contrast_weight(index, style["but_at"])
            return F.when(entry["valence"].isNotNull(), weighted).otherwise(0.0)

        return array_sum(F.transform(entries, score_token))

    has_non_caps_word = F.exists(words, lambda word: ~is_all_caps(word))
    style = text_style(text, tokens).withField("mixed_case", has_non_caps_word)
    return normalize(bind(style, sum_valences), text)


def _contextual_valence(
    words: Column, tokens: Column, entries: Column, index: Column, mixed_case: Column
) -> Column:
    """Return the valence of the lexicon word at ``index``, adjusted for the surrounding tokens."""

    def token_at(offset: Column | int) -> Column:
        return F.get(tokens, index + offset)

    def join_span(start: int, end: int) -> Column:
        return F.array_join(
            F.array(*[token_at(offset) for offset in range(start, end + 1)]), " ", ""
        )

    def apply_modifier(acc: Column, gap: Column) -> Column:
        prev_index = index - gap - 1
        prev_token = F.get(tokens, prev_index)
        prev_entry = F.get(entries, prev_index)
        caps_emphasis = F.when(
            mixed_case & is_all_caps(F.get(words, prev_index)), CAPITALS_EMPHASIS
        ).otherwise(0.0)
        boost = F.coalesce(
            (prev_entry["boost"] + caps_emphasis) * F.lit(list(BOOSTER_DECAY))[gap],
            F.when(
                (gap > 0) & F.concat_ws(" ", prev_token, token_at(-gap)).isin(*HEDGES),
                HEDGE_WEIGHT,
            ),
            F.lit(0.0),
        )
        tokens_between = F.slice(tokens, F.greatest(prev_index + 2, F.lit(1)), gap)
        factor = (
            F.when(prev_entry["valence"].isNotNull(), 1.0)
            .when(
                (prev_token == "never")
                & F.arrays_overlap(tokens_between, F.lit(["so", "this"])),
                NEVER_SO_FACTOR,
            )
            .when(
                (prev_token == "without") & F.array_contains(tokens_between, "doubt"),
                1.0,
            )
            .when(prev_entry["negates"], prev_entry["factor"])
            .when(prev_token.contains("n't"), NEGATION_FACTOR)
            .otherwise(1.0)
        )
        return (acc + F.signum(acc) * boost) * factor

    def is_unlisted_negator(word: str, offset: int) -> Column:
        """Match ``word`` at ``offset`` unless it is a lexicon negator, which the general rule handles."""
        return (token_at(offset) == word) & ~F.get(entries, index + offset)[
            "negates"
        ].eqNullSafe(True)

    after_no = (
        is_unlisted_negator("no", -1)
        | is_unlisted_negator("no", -2)
        | (is_unlisted_negator("no", -3) & token_at(-1).isin("or", "nor"))
    )
    after_least = is_unlisted_negator("least", -1) & ~token_at(-2).isin(
        "at", "very"
    ).eqNullSafe(True)
    is_modifier_only = join_span(0, 1).isin(*HEDGES) | (
        (token_at(0) == "no") & F.get(entries, index + 1)["valence"].isNotNull()
    )

    base_valence = apply_caps_emphasis(
        entries[index]["valence"] * _negation_factor(after_no), words[index], mixed_case
    )
    modified_valence = F.aggregate(
        F.lit(list(range(len(BOOSTER_DECAY)))), base_valence, apply_modifier
    )
    lookup_idiom = hashed_lookup(IDIOMS, "double")
    resolved_valence = F.coalesce(
        *[bind(join_span(*span), lookup_idiom) for span in IDIOM_SPANS],
        modified_valence,
    )
    return F.when(is_modifier_only, 0.0).otherwise(
        resolved_valence * _negation_factor(after_least)
    )


def _negation_factor(is_negated: Column) -> Column:
    return F.when(is_negated, NEGATION_FACTOR).otherwise(1.0)

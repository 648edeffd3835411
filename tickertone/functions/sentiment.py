"""Rules that combine a text's lexicon entries into a sentiment score between -1 and 1.

Implements the five VADER heuristics of Hutto and Gilbert (ICWSM 2014): capitalization, degree
modifiers, negation, contrast and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.text import count_occurrences, split_words
from tickertone.functions.values import bind

# Published weights for the heuristics.
CAPITALS_EMPHASIS = 0.733
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_EMPHASIS = 0.18
MANY_QUESTIONS_EMPHASIS = 0.96
NORMALIZATION_ALPHA = 15
LABEL_THRESHOLD = 0.05

# Scores have four decimal places.
FIXED_POINT_SCALE = 10_000

# Floating-point tolerances for valences that sum to zero and means that equal a threshold.
ZERO_SUM_TOLERANCE = 1e-9
THRESHOLD_TOLERANCE = 1e-12


class ScoringRules(NamedTuple):
    """A tokenizer (``split``) and its scoring function (``score``).

    ``score`` takes the text and three parallel arrays: the original words, the lowercase tokens,
    and each token's ``(valence, boost, negates, factor)`` lexicon entry, or null if it has none.
    Lexicon phrases of up to ``phrase_words`` words are treated as a single token.
    """

    split: Callable[[Column], Column]
    score: Callable[[Column, Column, Column, Column], Column]
    phrase_words: int = 1


def compound_score(
    text: Column, words: Column, tokens: Column, entries: Column
) -> Column:
    """Score ``text`` using the five heuristics. Null text yields null."""

    def sum_valences(style: Column) -> Column:
        def score_token(entry: Column, index: Column) -> Column:
            emphasized = apply_caps_emphasis(
                entry["valence"], words[index], style["mixed_case"]
            )
            weighted = _apply_modifiers(emphasized, entries, index) * contrast_weight(
                index, style["but_at"]
            )
            return F.when(entry["valence"].isNotNull(), weighted).otherwise(0.0)

        return array_sum(F.transform(entries, score_token))

    return normalize(bind(text_style(text, tokens), sum_valences), text)


CORE_RULES = ScoringRules(split_words, compound_score)


def _apply_modifiers(valence: Column, entries: Column, index: Column) -> Column:
    """Apply the boosters and negators among the three words before ``index``, nearest first."""

    def apply_modifier(acc: Column, gap: Column) -> Column:
        prev_entry = F.get(entries, index - gap - 1)
        boost = (
            F.coalesce(prev_entry["boost"], F.lit(0.0))
            * F.lit(list(BOOSTER_DECAY))[gap]
        )
        return (
            F.when(prev_entry.isNull(), acc)
            .when(prev_entry["negates"], acc * NEGATION_FACTOR)
            .otherwise(acc + F.signum(acc) * boost)
        )

    return F.aggregate(F.lit(list(range(len(BOOSTER_DECAY)))), valence, apply_modifier)


def text_style(text: Column, tokens: Column) -> Column:
    """Return a struct of ``mixed_case`` (has lowercase letters) and ``but_at`` (first "but" index, or -1)."""
    return F.struct(
        text.rlike(r"\p{IsLowercase}").alias("mixed_case"),
        (F.array_position(tokens, CONTRAST_WORD) - 1).cast("int").alias("but_at"),
    )


def array_sum(values: Column) -> Column:
    """Sum an array of mostly zero doubles from left to right."""
    return F.aggregate(F.array_remove(values, 0.0), F.lit(0.0), lambda acc, x: acc + x)


def is_all_caps(word: Column) -> Column:
    """Check whether a word contains letters and all of them are uppercase."""
    return (word == F.upper(word)) & (word != F.lower(word))


def apply_caps_emphasis(valence: Column, word: Column, mixed_case: Column) -> Column:
    """Increase the magnitude of ``valence`` for an all-caps word in mixed-case text."""
    emphasis = F.when(mixed_case & is_all_caps(word), CAPITALS_EMPHASIS).otherwise(0.0)
    return valence + F.signum(valence) * emphasis


def contrast_weight(index: Column, but_index: Column) -> Column:
    """Return a lower weight before "but" and a higher one after it. ``but_index`` is -1 if absent."""
    return (
        F.when((but_index < 0) | (index == but_index), 1.0)
        .when(index < but_index, BEFORE_CONTRAST_WEIGHT)
        .otherwise(AFTER_CONTRAST_WEIGHT)
    )


def normalize(valence_sum: Column, text: Column) -> Column:
    """Add punctuation emphasis to ``valence_sum`` and normalize the result to [-1, 1]."""
    question_count = count_occurrences(text, "?")
    exclamation_emphasis = (
        F.least(count_occurrences(text, "!"), F.lit(MAX_EXCLAMATIONS))
        * EXCLAMATION_EMPHASIS
    )
    question_emphasis = (
        F.when(question_count < 2, 0.0)
        .when(question_count < 4, question_count * QUESTION_EMPHASIS)
        .otherwise(MANY_QUESTIONS_EMPHASIS)
    )

    def add_emphasis(raw_score: Column) -> Column:
        emphasized = raw_score + F.signum(raw_score) * (
            exclamation_emphasis + question_emphasis
        )
        return F.when(F.abs(raw_score) <= ZERO_SUM_TOLERANCE, 0.0).otherwise(emphasized)

    def rescale(score: Column) -> Column:
        return (
            to_fixed_point(score / F.sqrt(score * score + NORMALIZATION_ALPHA))
            / FIXED_POINT_SCALE
        )

    return bind(bind(valence_sum, add_emphasis), rescale)


def mood_label(score: Column) -> Column:
    """Label a score as ``positive``, ``negative`` or ``neutral``. A null score yields null."""
    threshold = LABEL_THRESHOLD - THRESHOLD_TOLERANCE
    return bind(
        score,
        lambda value: F.when(value >= threshold, "positive")
        .when(value <= -threshold, "negative")
        .when(value.isNotNull(), "neutral"),
    )


def to_fixed_point(score: Column) -> Column:
    """Convert a score to integer ten-thousandths so that sums are exact regardless of row order."""
    return F.rint(score * FIXED_POINT_SCALE).cast("bigint")


def fixed_point_mean(fixed_point_sum: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores from their fixed-point sum, or null if ``count`` is zero."""
    return F.try_divide(fixed_point_sum, count * FIXED_POINT_SCALE)

"""Expressions that tokenize text into words and ticker symbols. Each scans the full text once."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.values import bind

# In Java, an explicit character class is a single table lookup, several times faster than \p{Punct}.
_PUNCTUATION = re.escape(string.punctuation)
_CONTROL_WHITESPACE = r"\t\n\x0B\f\r"

# Matches whitespace other than a space, or a word's leading or trailing punctuation.
WORD_EDGE = (
    rf"[{_PUNCTUATION}{_CONTROL_WHITESPACE}]"
    rf"(?:(?<=\s)|(?<!\S[{_PUNCTUATION}])[{_PUNCTUATION}]*+|(?<![{_PUNCTUATION}]{{2}})[{_PUNCTUATION}]*+(?!\S))"
)

# In Java patterns, \p{Alnum} and \s cover ASCII only.
CASHTAG = r"(?<!\p{Alnum})\$([\p{Alnum}.]*\p{Alnum})"
SYMBOL = r"\p{Alnum}(?:[\p{Alnum}.]*\p{Alnum})?"


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace and strip leading and trailing ASCII punctuation from each word."""
    return F.array_remove(F.split(F.regexp_replace(text, WORD_EDGE, " "), " "), "")


def lower_each(texts: Column) -> Column:
    """Lowercase each string in an array to match the lexicon's token format."""
    return F.transform(texts, lambda text: F.lower(text))


def phrase_at(words: Column, index: Column, size: Column | int) -> Column:
    """Join the ``size`` words starting at ``index`` with spaces, or return null if too few remain."""
    return F.when(
        index + size <= F.size(words),
        F.array_join(F.slice(words, index + 1, size), " "),
    )


def join_phrases(
    words: Column, is_known_phrase: Callable[[Column], Column], max_words: int
) -> Column:
    """Merge each known phrase, matched in lowercase, into a single token.

    Overlaps are resolved in favour of the earliest match, then the longest.
    """

    def longest_match_size(_: Column, index: Column) -> Column:
        sizes = range(max_words, 1, -1)
        return F.coalesce(
            *[
                F.when(is_known_phrase(F.lower(phrase_at(words, index, n))), n)
                for n in sizes
            ],
            F.lit(1),
        )

    def in_earlier_phrase(sizes: Column, index: Column) -> Column:
        return F.greatest(
            F.lit(False),
            *[F.get(sizes, index - offset) > offset for offset in range(1, max_words)],
        )

    def resolve_overlaps(sizes: Column) -> Column:
        return F.transform(
            sizes,
            lambda size, index: F.when(in_earlier_phrase(sizes, index), 1).otherwise(
                size
            ),
        )

    def merge_words(sizes: Column) -> Column:
        def build_token(size: Column, index: Column) -> Column:
            return F.when(
                ~in_earlier_phrase(sizes, index), phrase_at(words, index, size)
            )

        return F.array_compact(F.transform(sizes, build_token))

    return bind(
        bind(F.transform(words, longest_match_size), resolve_overlaps), merge_words
    )


def cashtags(text: Column) -> Column:
    """Extract cashtag symbols: ``($zqvt.)`` yields ``zqvt``, while ``US$12`` does not match."""
    return F.regexp_extract_all(text, F.lit(CASHTAG), 1)


def symbol_words(text: Column) -> Column:
    """Extract candidate ticker symbols: runs of ASCII letters, digits and inner dots."""
    return F.regexp_extract_all(text, F.lit(SYMBOL), 0)


def ascii_upper(text: Column) -> Column:
    """Uppercase only a-z, so that non-ASCII letters cannot produce false ticker matches."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(is_ascii, F.upper(text)).otherwise(translated)


def is_english(lang: Column) -> Column:
    """Match the language code ``en`` case-insensitively, in a form that allows Parquet predicate pushdown."""
    return lang.isin("en", "EN", "En", "eN")


def count_occurrences(text: Column, char: str) -> Column:
    """Count occurrences of the ASCII character ``char`` in ``text``."""
    count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))
    return F.when(text.contains(char), count).otherwise(0)

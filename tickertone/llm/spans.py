"""Split texts into short spans for insult detection, and find the spans associated with toxic labels.

A span is a case-folded run of letters and digits. To handle obfuscation, the runs of a word with internal
punctuation (``id-iot``) are also joined into one span, as are three or more letters with the same separator
(``i d i o t``, ``i - d - i - o - t``) in Latin, Greek, Cyrillic and the other two-byte UTF-8 alphabets.
Runs longer than ``MAX_SPAN`` characters are split into overlapping windows, so no text is skipped.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.frames import salted_left_join
from tickertone.llm.texts import map_texts
from tickertone.session import materialize

MAX_SPAN = 16
WORD_CACHE_SIZE = 300_000
ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")
LETTER = rb"(?:[a-z]|[\xc3-\xdf][\x80-\xbf])"
GAP = rb"[^a-z0-9\x80-\xff]"
SPACED_LETTERS = re.compile(
    rb"%b(%b(%b++)%b(?:\2%b)+)(?=%b|\Z)" % (GAP, LETTER, GAP, LETTER, LETTER, GAP)
)
SENTENCE_END = re.compile(rb"[.!?]\s|\n")

# Lowercases A to Z and maps all ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes(
    32 if 9 <= code <= 13 else code for code in range(256)
).lower()

STEM_CHARACTERS = 5
# Assumed frequency of an insult, relative to other words, in sentences labelled clean.
LABEL_NOISE = 0.05
# Other sentences in a toxic text need at least this fraction of the top sentence's evidence to qualify.
RUNNER_UP_SHARE = 0.1
# Fraction of toxic texts that may end up with no toxic sentence.
UNCERTAIN_SHARE = 0.25
MAX_BROADCAST_SPANS = 500_000


def word_line(text: bytes) -> bytes:
    """Normalize a text to space-separated words, appending each run of spaced-out letters as an extra word."""
    normalized = b" " + text.translate(NORMALIZATION_TABLE)
    return b" ".join(
        [
            normalized,
            *(
                letters.replace(sep, b"")
                for letters, sep in SPACED_LETTERS.findall(normalized)
            ),
        ]
    )


def extract_words(text: bytes) -> set[bytes]:
    """Return the distinct words in ``word_line(text)``."""
    return set(word_line(text).split())


def spans_of(word: bytes) -> list[str]:
    """Return a word's spans, or an empty list if it has no letters or digits."""
    runs = ALPHANUMERIC_RUN.findall(
        unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold()
    )
    if len(runs) > 1:
        runs.append("".join(runs))
    if not runs or len(runs[-1]) <= MAX_SPAN:
        return runs
    step = MAX_SPAN // 2
    return [
        run[start : start + MAX_SPAN]
        for run in runs
        for start in range(0, max(len(run) - step, 1), step)
    ]


def extract_sentences(text: Column | str) -> Column:
    """Return a text's distinct sentences that have spans, each as its sorted distinct spans joined by spaces."""

    def init_task() -> Callable[[list[bytes]], pa.Array]:
        get_spans = lru_cache(WORD_CACHE_SIZE)(spans_of)

        def split_sentences(text: bytes) -> list[str]:
            span_sets = (
                {span for word in extract_words(sentence) for span in get_spans(word)}
                for sentence in SENTENCE_END.split(text)
            )
            return sorted({" ".join(sorted(spans)) for spans in span_sets if spans})

        return lambda texts: pa.array(
            map(split_sentences, texts), pa.list_(pa.string())
        )

    return map_texts(init_task, "array<string>", text)


def count_spans(sentences: DataFrame) -> DataFrame:
    """Count the distinct sentences containing each ``span``: ``toxic`` if seen only in toxic texts, else ``clean``.

    Deduplicating sentences stops near-duplicates of one text from inflating the evidence for its spans.
    """
    distinct = sentences.groupBy("sentence").agg(F.min("label").alias("label"))
    spans = distinct.select("label", F.explode(F.split("sentence", " ")).alias("span"))
    return spans.groupBy("span").agg(
        F.sum("label").alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    )


def find_toxic_sentences(sentences: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the sentences that make their ``source`` texts toxic, each with its top-scoring span as ``witness``.

    Most of a toxic text is harmless. A sentence is toxic if its ``compute_span_evidence`` score outweighs the prior
    odds against any single stem in its text and reaches ``RUNNER_UP_SHARE`` of that text's top score. With few
    examples none may qualify, so each text's top sentence is also included unless it scores among the lowest across
    texts, where mislabelled texts tend to fall. Ties for the witness go to the longest span.
    """
    spans = sentences.filter("label = 1").withColumn(
        "span", F.explode(F.split("sentence", " "))
    )
    best_span = F.max(
        F.struct(
            "evidence", F.length("span").alias("length"), F.col("span").alias("witness")
        )
    ).alias("best")
    candidates = (
        _with_evidence(spans, compute_span_evidence(counts))
        .groupBy("source", "sentence")
        .agg(best_span)
    )
    stem_counts = spans.groupBy("source").agg(F.sum(F.length("span")).alias("n_stems"))
    ranked = candidates.join(stem_counts, "source").withColumn(
        "top", F.max("best").over(Window.partitionBy("source"))
    )
    ranked = materialize(ranked, "suspect-sentences")
    min_evidence = (
        ranked.select("source", "top.evidence")
        .distinct()
        .agg(F.percentile("evidence", UNCERTAIN_SHARE))
        .first()[0]
    )

    evidence = F.col("best.evidence")
    has_strong_evidence = evidence >= F.greatest(
        F.log("n_stems"), RUNNER_UP_SHARE * F.col("top.evidence")
    )
    is_best = (F.col("best") == F.col("top")) & (evidence >= F.lit(min_evidence))
    return (
        ranked.filter(has_strong_evidence | is_best)
        .select("sentence", "best.witness")
        .distinct()
    )


def compute_span_evidence(counts: DataFrame) -> DataFrame:
    """Return spans with positive ``evidence``: the log-likelihood ratio of being an insult versus label-independent.

    A span's evidence is the maximum of its own score and the scores of the groups of spans that share a five-character
    stem with it. Each group's largest toxic count is excluded, so one insult does not inflate similarly spelled words.
    """
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_fraction = n_toxic / (n_toxic + n_clean) if n_toxic else 1.0
    toxic_log_ratio = math.log(
        (1 - LABEL_NOISE * (1 - toxic_fraction)) / toxic_fraction
    )

    def compute_evidence(toxic_count: Column, clean_count: Column) -> Column:
        return (
            toxic_count * toxic_log_ratio + clean_count * math.log(LABEL_NOISE)
        ).alias("evidence")

    padded_span = F.concat(F.lit(" "), "span", F.lit(" "))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(padded_span) - STEM_CHARACTERS + 1, F.lit(1))
    )
    span_stems = F.array_distinct(
        F.transform(
            starts, lambda start: F.substring(padded_span, start, STEM_CHARACTERS)
        )
    )
    stems = counts.withColumn("stem", F.explode(span_stems))
    stem_scores = stems.groupBy("stem").agg(
        compute_evidence(F.sum("toxic") - F.max("toxic"), F.sum("clean"))
    )
    inherited_scores = (
        stems.filter("toxic > clean")
        .join(stem_scores.filter("evidence > 0"), "stem")
        .select("span", "evidence")
    )
    direct_scores = counts.select(
        "span", compute_evidence(F.col("toxic"), F.col("clean"))
    ).filter("evidence > 0")
    return (
        direct_scores.union(inherited_scores)
        .groupBy("span")
        .agg(F.max("evidence").alias("evidence"))
    )


def _with_evidence(spans: DataFrame, span_evidence: DataFrame) -> DataFrame:
    """Inner-join spans to their evidence. The join is broadcast or salted to avoid skew from common words."""
    span_evidence = materialize(span_evidence, "suspects")
    if span_evidence.count() <= MAX_BROADCAST_SPANS:
        return spans.join(F.broadcast(span_evidence), "span")
    return salted_left_join(spans, span_evidence, "span", "sentence").filter(
        F.isnotnull("evidence")
    )

"""Identify languages by Bayesian fusion of text, markup, URL and host evidence.

    posterior = likelihood(text) x likelihood(declared code) x likelihood(suffix) x prior(host)

Text likelihoods come from a naive Bayes model of byte trigrams. The host prior is the mean prediction for
the host's other rows, smoothed towards its domain, then its suffix, then the corpus. The text likelihood
dominates for long texts, while the other evidence decides short ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.addresses import host_domain, host_suffix
from tickertone.llm.arrays import as_lists, as_structs, flatten_blobs, sizes_to_offsets
from tickertone.llm.frames import (
    hash_fraction,
    salted_left_join,
    materialize_with_row_id,
    row_key,
    unique_column_name,
    aggregate_to_array,
    utf8_bytes,
)
from tickertone.llm.texts import map_texts, iter_text_batches
from tickertone.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
SMOOTHING_PSEUDOCOUNT = 0.05
# Each byte appears in three trigrams, so their log-likelihoods count the same evidence three times.
TRIGRAM_OVERLAP = 3

# Lowercases ASCII letters and maps all other ASCII characters to spaces.
LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()

# Country-code TLDs with a single dominant language.
LANGUAGE_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class TextProfiles:
    """The log-likelihood of each trigram bucket in each language.

    The first language is ``UNDETERMINED``. Its trigram distribution is uniform, so it scores highest
    for scripts and noise that match no known language.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new Parquet table, for use on unlabelled corpora."""
        columns = {
            "language": self.languages,
            "log_likelihoods": [row.tobytes() for row in self.log_likelihoods],
        }
        spark.createDataFrame(
            pa.table({"place": range(len(self.languages)), **columns})
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextProfiles:
        """Read saved profiles."""
        table = spark.read.parquet(path).toArrow().sort_by("place")
        values, _ = flatten_blobs(table["log_likelihoods"], np.float32)
        return cls(tuple(table["language"].to_pylist()), values.reshape(len(table), -1))


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for the non-text evidence.

    ``declared`` and ``suffix`` are the probabilities that each hint is correct when present.
    ``parent_rows`` is the smoothing weight of the parent level's prior, as an equivalent number of rows.
    """

    declared: float = 0.9
    suffix: float = 0.7
    parent_rows: float = 5.0


def train_profiles(
    examples: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    rows_per_language: int = 5000,
) -> TextProfiles:
    """Train trigram profiles on a hash-based sample of about ``rows_per_language`` full texts per label.

    Languages with fewer texts use all of them. Rows with a null or empty text or label are ignored; if none
    remain, the model contains only ``UNDETERMINED``. To bound the model size, more than ``MAX_LANGUAGES``
    labels raise a ``ValueError``.
    """
    label = F.col(label_col).cast("string")
    labelled_df = examples.select(
        label.alias("label"), utf8_bytes(text_col).alias("text")
    )
    labelled_df = labelled_df.filter(
        ~F.col("label").isin("", UNDETERMINED) & (F.length("text") > 0)
    )
    # Duplicates are sampled together, so count distinct texts to keep heavy duplication from shrinking the sample.
    label_counts_df = labelled_df.groupBy("label").agg(F.approx_count_distinct("text"))
    label_counts = dict(sorted(label_counts_df.limit(MAX_LANGUAGES + 1).collect()))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} distinct values")

    def add_trigram_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        label_ids = batch["number"].to_numpy()
        for label_id in np.unique(label_ids):
            for _, texts in iter_text_batches(
                batch["text"].filter(label_ids == label_id)
            ):
                totals[label_id] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=totals.shape[1]
                )

    label_id = F.array_position(
        F.lit(list(label_counts)).cast("array<string>"), F.col("label")
    ).cast("int")
    sample_rate = F.get(
        F.lit([0.0, *(rows_per_language / count for count in label_counts.values())]),
        label_id,
    )
    sample_df = (
        labelled_df.filter(hash_fraction("text") < sample_rate)
        .select(label_id.alias("number"), "text")
        .distinct()
    )
    counts = (
        aggregate_to_array(
            sample_df, add_trigram_counts, len(label_counts) + 1, 2**BUCKET_BITS
        )[:, 1:]
        + SMOOTHING_PSEUDOCOUNT
    )
    log_likelihoods = (
        np.log(counts / counts.sum(axis=1, keepdims=True)) / TRIGRAM_OVERLAP
    )
    return TextProfiles(
        (UNDETERMINED, *label_counts),
        np.pad(log_likelihoods, [(0, 0), (1, 0)]).astype(np.float32),
    )


def identify_languages(
    df: DataFrame,
    profiles: TextProfiles,
    key: Column | str = "doc_id",
    text: Column | str = "text",
    declared: Column | str | None = None,
    host: Column | str | None = None,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return each row's ``key``, most probable ``language`` and that language's posterior as ``confidence``.

    ``text_language``, ``declared_language`` and ``prior_language`` give the separate predictions of the text,
    the markup and the host prior. Null texts and texts without letters are ``UNDETERMINED`` with confidence 0
    and do not contribute to any prior. Null or unknown declared codes and suffixes are ignored, and a null
    host falls back to the corpus prior. Ties are broken by the order of ``profiles.languages``.
    Duplicate rows each get a result and a vote. Votes are pre-aggregated per host before any shuffle and
    joined back with salting, so skew from a single host or a heavily duplicated row is safe.
    """
    hints = [
        F.lit(None).cast("string") if hint is None else hint
        for hint in (declared, host)
    ]
    input_df = df.select(key, text, *hints)
    scored_df = input_df.toDF("key", "text", "declared", "host").withColumn(
        "text", _combine_evidence(df, profiles, weights)
    )
    evidence_df = materialize_with_row_id(
        scored_df.select("key", "declared", "host", "text.*"),
        "serial",
        "language-evidence",
    )
    with_prior_df = _with_host_prior(
        evidence_df, len(profiles.languages), weights.parent_rows
    )

    def get_top_language(scores: Column) -> Column:
        return F.get(
            F.lit(list(profiles.languages)),
            F.array_position(scores, F.array_max(scores)) - 1,
        )

    joint = F.col("joint")
    marginal = F.aggregate(joint, F.lit(0.0), lambda acc, x: acc + x)
    return with_prior_df.withColumn(
        "joint", F.zip_with("vote", "prior", lambda vote, prior: vote * prior)
    ).select(
        F.col("key").alias(input_df.columns[0]),
        get_top_language(joint).alias("language"),
        F.coalesce(F.try_divide(F.array_max(joint), marginal), F.lit(0.0)).alias(
            "confidence"
        ),
        "text_language",
        F.col("declared").alias("declared_language"),
        get_top_language(F.col("prior")).alias("prior_language"),
    )


def keep_languages(
    docs: DataFrame,
    profiles: TextProfiles,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
    declared: Column | str | None = None,
    host: Column | str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows classified as a ``wanted`` language (default: any known one) with at least ``min_confidence``.

    The schema is unchanged. Null texts and texts without letters are rejected. If a row is rejected,
    so are all rows with the same id and text.
    """
    key_col = unique_column_name(docs, "row_key")
    predictions_df = identify_languages(
        docs,
        profiles,
        row_key(id_col, text_col).alias(key_col),
        text_col,
        declared,
        host,
    )
    is_wanted = F.col("language").isin(
        list(profiles.languages[1:] if wanted is None else wanted)
    )
    rejected_df = predictions_df.filter(
        ~is_wanted | (F.col("confidence") < min_confidence)
    ).select(key_col)
    # Materialize the rejected keys so Spark knows their size and can avoid shuffling the texts when few are rejected.
    return docs.join(
        materialize(rejected_df, "rejects"),
        row_key(id_col, text_col) == F.col(key_col),
        "left_anti",
    )


def _hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte (0 for non-letters) and each text's start offset."""
    codes = np.frombuffer(
        b" ".join([b"", *texts, b" "]).translate(LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    buckets = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - BUCKET_BITS
    buckets = np.maximum(buckets, 1) * (codes[1:-1] != 32)
    return (
        buckets.astype(np.intp),
        sizes_to_offsets([len(text) + 1 for text in texts])[:-1],
    )


def _combine_evidence(
    df: DataFrame, profiles: TextProfiles, weights: EvidenceWeights
) -> Column:
    """Compute ``text_language`` and ``vote``, the normalised product of the text, declared and suffix likelihoods."""
    languages = list(profiles.languages)
    profiles_bc = df.sparkSession.sparkContext.broadcast(profiles.log_likelihoods)

    def score_hint(hint_languages: pa.Array, reliability: float) -> np.ndarray:
        """Return a hint's log-likelihood ratios, assuming accuracy ``reliability`` and uniformly distributed errors."""
        log_ratio = math.log(
            reliability * max(len(languages) - 1, 1) / (1 - reliability)
        )
        return log_ratio * (
            hint_languages.to_numpy(zero_copy_only=False)[:, None]
            == np.array(languages, object)
        )

    def score_batch(
        texts: list[bytes], declared: pa.Array, suffix_language: pa.Array
    ) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        text_scores = np.stack(
            [
                np.add.reduceat(profile.take(buckets), offsets, dtype=float)
                for profile in profiles_bc.value
            ],
            1,
        )
        log_scores = (
            text_scores
            + score_hint(declared, weights.declared)
            + score_hint(suffix_language, weights.suffix)
        )
        votes = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        has_letters = np.maximum.reduceat(buckets, offsets) > 0
        votes *= (has_letters / votes.sum(axis=1))[:, None]
        return as_structs(
            text_language=pa.array(languages).take(text_scores.argmax(axis=1)),
            vote=as_lists(
                votes.ravel(),
                np.repeat(np.arange(len(texts)), len(languages)),
                len(texts),
            ),
        )

    suffix = host_suffix(F.col("host"))
    suffix_language = F.coalesce(
        *(
            F.when(suffix.isin(*tlds), language)
            for language, tlds in LANGUAGE_SUFFIXES.items()
        )
    )
    return map_texts(
        lambda: score_batch,
        "text_language string, vote array<double>",
        "text",
        F.col("declared"),
        suffix_language,
    )


def _with_host_prior(
    evidence_df: DataFrame, n_languages: int, parent_rows: float
) -> DataFrame:
    """Add a leave-one-out ``prior`` to each row. Other rows' votes count once, at the most specific shared level."""

    def sum_votes(votes_col: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(votes_col)[i]), F.lit(0.0))
                for i in range(n_languages)
            )
        )

    def subtract_votes(parent_votes: Column, child_votes: Column) -> Column:
        return F.zip_with(
            parent_votes,
            child_votes,
            lambda parent, child: F.greatest(parent - child, F.lit(0.0)),
        )

    def smooth_votes(parent_prior: Column, votes: Column) -> Column:
        def blend_with_prior(total_weight: Column) -> Column:
            return F.zip_with(
                votes,
                parent_prior,
                lambda count, prob: (count + parent_rows * prob) / total_weight,
            )

        return F.aggregate(
            votes, F.lit(float(parent_rows)), lambda acc, x: acc + x, blend_with_prior
        )

    host_votes_df = materialize(
        evidence_df.groupBy("host").agg(sum_votes("vote").alias("host_votes")),
        "host-votes",
    )
    hosts_df = host_votes_df.withColumns(
        {"domain": host_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}
    )
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(
            sum_votes("host_votes").alias(f"{level}_votes")
        )
        hosts_df = materialize(
            salted_left_join(hosts_df, totals_df, level, "host"), f"{level}-votes"
        )

    # A row with a null host is treated as its own group at every level.
    level_votes = [
        F.coalesce(f"{level}_votes", "vote") for level in ("suffix", "domain", "host")
    ]
    hierarchy = [
        F.lit(host_votes_df.agg(sum_votes("host_votes")).first()[0]),
        *level_votes,
        F.col("vote"),
    ]
    uniform_prior = F.array_repeat(F.lit(1 / n_languages), n_languages)
    prior = F.aggregate(
        F.array(*map(subtract_votes, hierarchy, hierarchy[1:])),
        uniform_prior,
        smooth_votes,
    )
    return salted_left_join(
        evidence_df, hosts_df.drop("domain", "suffix"), "host", "serial"
    ).withColumn("prior", prior)

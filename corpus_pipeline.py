"""Corpus pipeline from raw documents to packed training sequences, persisting each stage's output.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of name. Every stage processes texts of
any length without truncation, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.decontamination import drop_contaminated
from tickertone.llm.language import (
    UNDETERMINED,
    TextProfiles,
    keep_languages,
    train_profiles,
)
from tickertone.llm.lines import drop_common_lines
from tickertone.llm.queries import (
    PACKING_VOCABULARY,
    build_packed_chunks,
    read_corpus,
    read_texts,
)
from tickertone.llm.simhash import drop_near_duplicates
from tickertone.llm.tokenizing import vocabulary_path
from tickertone.session import get_job_dir
from tickertone.sources.files import exists
from tickertone.sources.landing import table_path
from tickertone.sources.provenance import get_or_build_version, file_fingerprints

log = logging.getLogger(__name__)

# Each stage's dependencies besides its input documents. A change invalidates that stage and all downstream stages.
SETTINGS = {
    "language_id": {"min_confidence": 0.65, "require_profiles": False},
    "line_dedup": {"min_documents": 10},
    "simhash_near_dedup": {"shingle_words": 3, "max_distance": 2},
    "decontamination": {"window": 10},
    "packing": {"vocabulary_dir": None},
}
TABLES = {
    "language_id": ("documents", "language_profiles"),
    "decontamination": ("benchmark",),
}


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as a known language with sufficient confidence.

    Profiles are loaded from the ``language_profiles`` table (see ``TextProfiles.save``) if it exists, or else trained
    on the ``lang`` labels. ``source`` is used as the host. A null ``lang`` or ``source`` does not penalize a document.
    Texts without letters, including null and empty ones, are dropped. With neither profiles nor labels, the remaining
    texts cannot be classified and are kept with a warning; ``require_profiles`` raises ``ValueError`` instead.
    """
    settings = SETTINGS["language_id"]
    profiles_path = table_path(sf_dir, "language_profiles")
    profiles = (
        TextProfiles.load(spark, profiles_path)
        if exists(spark, profiles_path)
        else train_profiles(docs)
    )
    known_languages = profiles.languages[1:]
    if not known_languages and not docs.isEmpty():
        message = f"No document has a lang and there is no {profiles_path}, so languages cannot be told apart"
        if settings["require_profiles"]:
            raise ValueError(message)
        log.warning(message)
    return keep_languages(
        docs,
        profiles,
        known_languages or [UNDETERMINED],
        settings["min_confidence"],
        host="source",
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    No rows are dropped. A text that is null or has all its lines removed becomes an empty string.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = drop_common_lines(nested_df, **SETTINGS["line_dedup"])
    flattened_df = cleaned_df.select("text", "rest.*").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return flattened_df.to(docs.schema.toNullable())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row per SimHash cluster, choosing the smallest id. All texts without words form one cluster."""
    return drop_near_duplicates(docs, **SETTINGS["simhash_near_dedup"])


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), **SETTINGS["decontamination"]
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 4,096-token sequences. A null or empty text yields only the end-of-text token.

    Each chunk stores its token ``ids`` with its position, so ``build_padded_sequences`` only needs this table.
    """
    return build_packed_chunks(docs, **SETTINGS["packing"])


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages and return the token ids and position of each chunk of the retained documents.

    Each stage's output is written under ``out_dir`` with a fingerprint of its inputs and settings, then read back
    by the next stage. Rerunning with the same ``out_dir`` reuses the outputs whose fingerprints are unchanged.
    """
    job_dir = get_job_dir(spark, "corpus", out_dir)
    docs = read_texts(spark, sf_dir, "documents")
    version_path = None
    for name, stage in STAGES:
        provenance = {
            "after": version_path,
            "settings": SETTINGS.get(name),
            "inputs": _fingerprint_stage_inputs(spark, sf_dir, name),
        }
        version_path = get_or_build_version(
            spark, f"{job_dir}/{name}", provenance, partial(_write, stage, docs, sf_dir)
        )
        docs = spark.read.parquet(version_path)
    return docs


def _fingerprint_stage_inputs(
    spark: SparkSession, sf_dir: str, stage: str
) -> dict[str, str | None]:
    if stage == "packing":
        return {
            "vocabulary": vocabulary_path(
                PACKING_VOCABULARY, SETTINGS[stage]["vocabulary_dir"]
            )
        }
    paths = {name: table_path(sf_dir, name) for name in TABLES.get(stage, ())}
    return file_fingerprints(
        spark, {name: path for name, path in paths.items() if exists(spark, path)}
    )


def _write(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path)

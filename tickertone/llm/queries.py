"""Jobs that apply each corpus operator, with its production settings, to a directory of tables."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.addresses import host_name
from tickertone.llm.decontamination import with_contamination
from tickertone.llm.embeddings import embedding_groups
from tickertone.llm.filter_audit import audit_filters
from tickertone.llm.frames import salted_left_join
from tickertone.llm.language import identify_languages, train_profiles
from tickertone.llm.language_model import score_texts, train_ngram_model
from tickertone.llm.lines import drop_common_lines
from tickertone.llm.markup import declared_language, extract_page_text
from tickertone.llm.measures import measure_texts
from tickertone.llm.packing import pack_chunks, tokenize_into_chunks
from tickertone.llm.simhash import find_near_duplicate_groups
from tickertone.llm.token_counts import count_tokens, prose_sections
from tickertone.llm.tokenizing import vocabulary_path
from tickertone.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    sample_labelled_docs,
    score_toxicity,
    train_toxicity,
)
from tickertone.llm.url_filters import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    build_site_rules,
    build_wildcard_rules,
)
from tickertone.llm.vector_codes import Codebooks, encode_vectors, train_codebooks
from tickertone.llm.warc import pages_to_chunks, chunks_to_page_records
from tickertone.llm.warc_files import read_archives, write_archives
from tickertone.session import get_job_dir, materialize
from tickertone.sources.files import get_file_count_and_size
from tickertone.sources.landing import table_path

__all__ = [
    "corpus_languages",
    "benchmark_overlap",
    "archive_pages",
    "document_likelihoods",
    "common_line_removal",
    "similar_documents",
    "url_verdicts",
    "section_token_counts",
    "packed_documents",
    "similar_embeddings",
    "document_toxicity",
    "embedding_codes",
    "filter_interactions",
]

SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Hosts and paths that rarely contain useful training text.
BLOCKED_PATTERNS = [
    *("spam-*", "casino.*", "casino-*", "*.casino/*", "*.porn/*", "*.xxx/*"),
    *(
        "*/ads/*",
        "*/cart/*",
        "*/checkout/*",
        "*/login",
        "*/login/*",
        "*/wp-admin/*",
        "*/*.apk",
        "*/*.exe",
    ),
]
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
N_FOLDS = 10
TOXICITY_THRESHOLD = 0.3

ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20
MIN_SPEED_UP = 4


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``benchmark``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are much more expensive to process than to shuffle.

    Each Parquet row group is read by a single task, so a table with too few row groups to use more than
    a quarter of the cores is repartitioned first. Other tables keep their input partitioning.
    """
    df = read_corpus(spark, data_dir, name)
    n_files, n_bytes = get_file_count_and_size(spark, table_path(data_dir, name))
    n_scan_tasks = max(n_files, n_bytes // ROW_GROUP_BYTES, 1)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(target_partitions)
        if target_partitions >= MIN_SPEED_UP * n_scan_tasks
        else df
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page, using profiles trained on the document labels.

    Each row has either a ``doc_id`` or a ``page_id``. Pages use their declared language and host as extra signals.
    Documents use only their source, in place of a host. A document's own label is not used as a signal.
    """
    docs = read_texts(spark, data_dir, "documents")
    pages = read_texts(spark, data_dir, "pages")
    page_inputs = pages.select(
        "page_id",
        extract_page_text("html").alias("text"),
        declared_language("html").alias("declared"),
        host_name("url").alias("host"),
    )
    doc_inputs = docs.select("doc_id", "text", F.col("source").alias("host"))
    inputs = doc_inputs.unionByName(page_inputs, allowMissingColumns=True)
    key = F.struct("doc_id", "page_id").alias("ids")
    predictions = identify_languages(
        inputs, train_profiles(docs), key, declared="declared", host="host"
    )
    return predictions.select("ids.*", "*").drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    docs = read_texts(spark, data_dir, "documents")
    return with_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and read them back."""
    chunks = pages_to_chunks(read_texts(spark, data_dir, "pages"))
    return chunks_to_page_records(
        read_archives(write_archives(chunks, get_job_dir(spark, "warc", out_dir)))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of them, and flag the held-out 10%.

    The model keeps every training n-gram, including those that occur only once.
    """
    docs = read_texts(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(0, N_FOLDS)
    )
    model = train_ngram_model(docs.filter(~F.col("held_out")), min_count=1)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and report line counts and a hash of each remaining text."""
    cleaned = drop_common_lines(read_texts(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(read_texts(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest URL match in ``SITE_RULES``, falling back to wildcard patterns.

    A page with no site ``rule`` is blocked if it matches one of ``BLOCKED_PATTERNS``, reported as ``pattern``.
    """
    pattern_rules = build_wildcard_rules(
        _create_literal_df(
            spark,
            [(pattern, BLOCK) for pattern in BLOCKED_PATTERNS],
            "pattern",
            "verdict",
        )
    )
    pattern_results = apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), pattern_rules
    )
    pages = pattern_results.select(
        "page_id",
        "url",
        F.col("rule").alias("pattern"),
        F.col("verdict").alias("by_pattern"),
    )
    site_results = apply_url_rules(
        materialize(pages, "urls"),
        build_site_rules(
            _create_literal_df(spark, SITE_RULES, "host", "path", "verdict")
        ),
    )
    verdict = F.when(F.isnull("rule"), F.col("by_pattern")).otherwise(F.col("verdict"))
    return site_results.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "pattern"
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens in total, in its lead section and per paragraph."""
    docs = read_texts(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs,
        vocabulary_path(COUNTING_VOCABULARY, vocabulary_dir),
        prose_sections("text"),
    )
    return token_counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def build_packing_manifest(
    docs: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 4,096-token sequences, with a checksum of its token ids."""
    chunks = tokenize_into_chunks(
        docs, vocabulary_path(PACKING_VOCABULARY, vocabulary_dir), EOS_TOKEN_ID
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def build_packed_chunks(
    docs: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return the ``build_packing_manifest`` rows with each chunk's token ``ids``, for ``build_padded_sequences``."""
    chunks = tokenize_into_chunks(
        docs, vocabulary_path(PACKING_VOCABULARY, vocabulary_dir), EOS_TOKEN_ID
    )
    checksummed = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return pack_chunks(checksummed, unhashed=["ids"])


def packed_documents(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the packing manifest."""
    return build_packing_manifest(
        read_texts(spark, data_dir, "documents"), vocabulary_dir
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.9, and flag one per group to keep."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def document_toxicity(
    spark: SparkSession,
    data_dir: str,
    rows_per_label: int = TrainingConfig.rows_per_label,
    model_from: str | None = None,
    model_to: str | None = None,
) -> DataFrame:
    """Score all documents for toxicity, and flag the 25% whose labels are held out from training.

    The model trains on at most ``rows_per_label`` documents per class (toxic and clean). Scores depend only on
    the text, and a document is ``predicted`` toxic at 0.3 or above. The model is saved to ``model_to`` if set.
    If ``model_from`` is set, a saved model is loaded instead of training one, and no labels are needed.
    """
    held_out = _is_held_out(2, 4)
    if model_from:
        model = ToxicityModel.load(spark, model_from)
    else:
        labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
        examples = sample_labelled_docs(
            read_corpus(spark, data_dir, "documents"),
            labels,
            rows_per_label=rows_per_label,
        )
        model = train_toxicity(examples, training=TrainingConfig(rows_per_label))
    if model_to:
        model.save(spark, model_to)
    scored = score_toxicity(read_texts(spark, data_dir, "documents"), model)
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out, F.col("toxicity").alias("score"), predicted, "worst_word"
    )


def embedding_codes(
    spark: SparkSession,
    data_dir: str,
    codebooks_from: str | None = None,
    codebooks_to: str | None = None,
) -> DataFrame:
    """Quantize each valid embedding to 16 bytes, and report per-vector and per-label error and the codebook digest.

    Null labels form one group. Errors are partially aggregated per task and joined back with a salted join, so
    label skew is safe. The codebooks are saved to ``codebooks_to`` if set. If ``codebooks_from`` is set, saved
    codebooks are loaded instead of training new ones, which keeps codes consistent across runs.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codebooks = (
        Codebooks.load(spark, codebooks_from)
        if codebooks_from
        else train_codebooks(embeddings)
    )
    if codebooks_to:
        codebooks.save(spark, codebooks_to)
    encoded = encode_vectors(embeddings, codebooks).select(
        "vec_id", F.struct("label").alias("label"), "code", "error"
    )
    codes = materialize(encoded, "vector-codes")
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return salted_left_join(codes, label_errors, "label", "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language for all 120 orderings of five quality filters, including good documents lost.

    A document fails A if it has under 100 words, B if under 80% of its words are distinct, C if over 10% of its code
    points are A to Z, D if it contains any of ``#$%&*|``, and E if it duplicates the text of a smaller id.
    """
    failure_conditions = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct_words") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_repeat"),
    }
    label_flags = [
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    ]
    labels = read_corpus(spark, data_dir, "labels").groupBy("doc_id").agg(*label_flags)
    docs = measure_texts(read_texts(spark, data_dir, "documents"), ["lang"]).join(
        labels, "doc_id", "left"
    )
    return audit_filters(
        docs,
        failure_conditions,
        "lang",
        {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of string literals without using a Python worker."""
    row = F.explode(F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")).alias(
        "row"
    )
    column_exprs = [
        F.col("row")[index].alias(name) for index, name in enumerate(columns)
    ]
    return spark.range(1, numPartitions=1).select(row).select(*column_exprs)


def _is_held_out(fold: int, n_folds: int) -> Column:
    in_fold = F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
    return F.coalesce(in_fold, F.lit(False)).alias("held_out")

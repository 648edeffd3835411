import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    extra_columns_preserved,
    make_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    make_dataframe,
    to_sorted_rows,
    sample_dir,
)
from tickertone.llm.bloom import build_filter, quantise, read_levels
from tickertone.llm.language_model import (
    NORMALIZATION_TABLE,
    score_texts,
    train_ngram_model,
)
from tickertone.llm.queries import document_likelihoods
from tickertone.llm.texts import WordSpans

SENTENCE = "the quick brown fox jumps over the lazy dog"
TRAINING_TEXTS = [
    *(generate_text(seed, 150, 60) for seed in range(30)),
    *EDGE_CASE_TEXTS,
    *[SENTENCE] * 40,
]
RESULT_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def tokens_of(text):
    return [None, *(text or "").encode().lower().split(), None]


def reference_ngram_scores(rows, training_texts=TRAINING_TEXTS, min_count=2):
    counts = Counter(
        tuple(tokens[start : stop + 1])
        for tokens in map(tokens_of, training_texts)
        for stop in range(1, len(tokens))
        for start in range(max(stop - 2, 0), stop + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def estimate_count(ngram):
        if len(ngram) == 1 or counts[ngram] < min_count:
            return counts[ngram] * (len(ngram) == 1)
        lower_bound = 2 ** int(math.log2(counts[ngram]))
        return min(
            math.sqrt(lower_bound * (2 * lower_bound - 1)),
            estimate_count(ngram[1:]),
            estimate_count(ngram[:-1]),
        )

    for doc_id, text in rows:
        tokens, base_score, score = tuple(tokens_of(text)), 0.0, 0.0
        for i in range(1, len(tokens)):
            probability = (counts[tokens[i : i + 1]] + 0.1) / smoothed_total
            base_score += math.log10(probability)
            for start in range(i - 1, max(i - 3, -1), -1):
                if context_count := estimate_count(tokens[start:i]):
                    weight = 0.5 * context_count / (context_count + 200)
                    probability = (
                        weight * estimate_count(tokens[start : i + 1]) / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield doc_id, len(tokens) - 1, sum(
            (token,) in counts for token in tokens[1:]
        ), base_score, score


@pytest.fixture(scope="module")
def roomy_model(spark):
    """Train a model with a Bloom filter large enough to make false positives negligible."""
    return train_ngram_model(
        make_documents(spark, TRAINING_TEXTS), min_count=2, bits_per_entry=2000
    )


def test_word_hashes_match_only_for_equal_normalized_words():
    fragments = [
        b"",
        b"\0",
        b"a",
        b"\0" * 8,
        b"abcdefgh",
        b"abcdefgi",
        b"\xc3\xa9",
        b"x" * 64,
    ]
    words = sorted({b"".join(parts) for parts in product(fragments, repeat=5)} - {b""})
    hashes = WordSpans(
        [b" ".join(words), b"", b"\t\r\n".join(words).upper()], NORMALIZATION_TABLE
    ).hashes()
    assert len(set(hashes.tolist())) == len(words)
    assert (hashes[: len(words)] == hashes[len(words) :]).all()


def test_counts_are_quantised_on_log2_scale():
    assert quantise(np.array([0, 1, 2, 3, 4, 7, 8, 2**40]), 1).tolist() == [
        0,
        1,
        2,
        2,
        3,
        3,
        4,
        41,
    ]
    assert quantise(np.array([1, 2, 3, 4, 8]), 2).tolist() == [0, 1, 1, 2, 3]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(100_000, dtype=np.uint64)
    levels = np.random.default_rng(0).geometric(0.5, len(keys)) - 1
    bloom_filter = build_filter(keys, levels, 12)
    estimated_levels = read_levels(
        bloom_filter,
        np.zeros(len(keys), int),
        np.full(len(keys), len(bloom_filter)),
        keys,
    )
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.015


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 26, 0])
def test_scores_match_reference_implementation(spark, roomy_model, max_broadcast_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        SENTENCE.upper(),
        TRAINING_TEXTS[0],
        generate_text(77, 3000, 90),
        "x" * 1_100_000 + " the lazy dog",
    ]
    rows = [*enumerate(texts), (None, SENTENCE), (None, SENTENCE)]
    docs = with_extra_columns(
        make_dataframe(spark, rows, TEXT_SCHEMA), "scores", "ticket", "score"
    )
    scored_df = score_texts(docs, roomy_model, max_broadcast_bytes=max_broadcast_bytes)
    assert_results_equal(
        scored_df.select(RESULT_COLUMNS), reference_ngram_scores(rows), 1e-6
    )
    assert extra_columns_preserved(scored_df, "scores", "ticket")
    assert ("Exchange" in get_physical_plan(scored_df)) == (max_broadcast_bytes == 0)


def test_word_order_affects_ngram_score_but_not_unigram_score(spark, roomy_model):
    shuffled_text = " ".join(random.Random(3).sample(SENTENCE.split(), 9))
    original_row, shuffled_row = (
        score_texts(make_documents(spark, [SENTENCE, shuffled_text]), roomy_model)
        .orderBy("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > shuffled_row.score + 5


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = document_likelihoods(spark, sample_dir("sf0.01")).filter("held_out")
    base_score, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_document_likelihoods_include_singleton_ngrams(spark, tmp_path):
    rows = list(
        enumerate([SENTENCE, "a lazy fox", "the brown dog", None, "", "over", SENTENCE])
    )
    pq.write_table(make_arrow_table(rows, TEXT_SCHEMA), tmp_path / "documents.parquet")
    scored_df = document_likelihoods(spark, str(tmp_path))
    assert to_sorted_rows(scored_df.filter("held_out").select("doc_id")) == [(6,)]
    assert_results_equal(
        scored_df.select(RESULT_COLUMNS),
        reference_ngram_scores(rows, [text for _, text in rows[:6]], min_count=1),
        1e-6,
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_ngram_model(make_documents(spark, []))
    assert to_sorted_rows(
        score_texts(make_documents(spark, ["a b"]), model).select(RESULT_COLUMNS)
    ) == [(0, 3, 0, 0.0, 0.0)]
    assert score_texts(make_documents(spark, []), model).collect() == []

"""Tests for toxicity scoring. All sentences are synthetic, and their insults are deliberately obfuscated."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    extra_columns_preserved,
    make_documents,
    get_physical_plan,
    with_extra_columns,
    write_table,
)
from tests.support import (
    assert_results_equal,
    make_dataframe,
    to_sorted_rows,
    sample_dir,
)
from tickertone.llm.nystrom import BIAS_FEATURE, fit_svm, whitening_matrix
from tickertone.llm.queries import TOXICITY_THRESHOLD, document_toxicity
from tickertone.llm.spans import MAX_SPAN, spans_of, extract_words
from tickertone.llm.subsequences import (
    subsequence_kernel,
    build_weight_table,
    weighted_similarity,
)
from tickertone.llm.toxicity import (
    SIGMOID_STEEPNESS,
    ToxicityModel,
    TrainingConfig,
    sample_labelled_docs,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["idiot", "moron", "stupid", "pathetic", "дурак"]
HARMLESS = (
    "the a you we is are was so very what this that idea idiom audio radio into patriot more moon morning iron "
    "student studio rapid path athletic poetic plan report garden weather friend thanks друг рука"
).split()
STRINGS = [
    "a",
    "aaaa",
    "idiot",
    "idxiot",
    "toidi",
    "banana",
    "дурак",
    "дурaк",
    "größe",
    "0123456789abcdef",
]
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def sentence(seed, insult=None):
    rng = random.Random(seed)
    words = rng.sample(HARMLESS, 7) + ([insult] if insult else [])
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def reference_subsequence_kernel(left, right, decay):
    def dot_product(a, b):
        return sum(weight * b[subsequence] for subsequence, weight in a.items())

    def compute_weights(string):
        weights, padded = Counter(), f" {string} "
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[i] for i in indices)] += decay ** (
                indices[2] - indices[0] - 2
            )
        return weights

    left = compute_weights(left)
    right = compute_weights(right)
    return (
        dot_product(left, right)
        / (dot_product(left, left) * dot_product(right, right)) ** 0.5
    )


def get_toxicity_scores(spark, model, texts):
    return [
        row.toxicity
        for row in score_toxicity(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [(sentence(n, INSULTS[n % len(INSULTS)]), 1) for n in range(60)]
    benign_rows = [(sentence(n), 0) for n in range(100, 300)]
    invalid_rows = [(None, 1), ("", 1), ("?!", 0), ("garden", None), ("garden", 2)]
    return train_toxicity(
        make_dataframe(
            spark,
            toxic_rows + benign_rows + invalid_rows + toxic_rows[:9],
            "text string, toxic int",
        )
    )


def test_subsequence_kernel_matches_brute_force():
    expected = [
        [reference_subsequence_kernel(left, right, 0.6) for right in STRINGS[2:]]
        for left in STRINGS
    ]
    assert subsequence_kernel(STRINGS, STRINGS[2:], 0.6) == approx(
        np.array(expected), abs=1e-5
    )


def test_weight_table_matches_kernel_expansion():
    coefficients = np.random.default_rng(0).normal(size=6)
    weight_table = build_weight_table(STRINGS[4:], coefficients, 0.6)
    strings = STRINGS * 500
    expansion = subsequence_kernel(strings, STRINGS[4:], 0.6) @ coefficients
    assert weighted_similarity(strings, weight_table, 0.6) == approx(
        expansion, abs=1e-5
    )


def test_nystrom_features_reconstruct_kernel_against_each_landmark():
    landmarks = [*STRINGS[:5], STRINGS[0]]
    gram_matrix = subsequence_kernel(landmarks, landmarks, 0.6)
    similarities = subsequence_kernel(STRINGS, landmarks, 0.6)
    assert similarities @ whitening_matrix(gram_matrix) @ (
        gram_matrix @ whitening_matrix(gram_matrix)
    ).T == approx(similarities, abs=1e-5)


def test_svm_satisfies_optimality_conditions_when_all_examples_are_landmarks():
    strings = INSULTS + HARMLESS
    labels = np.repeat([1, -1], [len(INSULTS), len(HARMLESS)])
    gram_matrix = subsequence_kernel(strings, strings, 0.6)
    costs = np.linspace(1, 9, len(strings))
    coefficients, bias = fit_svm(gram_matrix, gram_matrix, labels, costs)
    slack = np.maximum(1 - labels * (gram_matrix @ coefficients + bias), 0)
    assert coefficients == approx(2 * costs * labels * slack, abs=1e-4) and 0 in slack
    assert coefficients.sum() == approx(bias / BIAS_FEATURE**2, abs=1e-4)


def test_span_extraction_handles_separators_and_long_words():
    assert extract_words(b"An I D\tI O T! x y") >= {
        b"an",
        b"idiot",
        b"t!",
    } and b"xy" not in extract_words(b"x y")
    assert (
        spans_of("(ＩＤ\u200bi-ot)".encode()) == ["id", "i", "ot", "idiot"]
        and spans_of(b"--\xff") == []
    )
    long_word = "".join(map(str, range(300)))
    windows = spans_of(long_word.encode())
    assert max(map(len, windows)) == MAX_SPAN
    assert all(
        any(long_word[start : start + 9] in window for window in windows)
        for start in range(len(long_word))
    )


@pytest.mark.parametrize(
    "gap", [" ", "   ", " - ", ". ", "\n", " " * 50_000], ids=lambda gap: repr(gap[:4])
)
@pytest.mark.parametrize("word", ["idiot", "blöd", "дурак"])
def test_joins_evenly_spaced_letters(gap, word):
    for text in (
        gap.join(word),
        f'so "{gap.join(word)}" then',
        f"y, o, u {gap.join(word)}{gap}again",
    ):
        assert word.encode() in extract_words(text.encode())


def test_wider_gap_separates_spaced_out_words():
    assert {word for word in extract_words(b"y o u  i d i o t") if len(word) > 1} == {
        b"you",
        b"idiot",
    }


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "i.d.i.o.t",
        "idxiot",
        "idiiot",
        "st*up*id",
        "stuupid",
        "mo-ron",
        "morron",
    ]
    obfuscated += ["pathettic", "pa.thextic", "idiots", "you,moron", "Дурак", "дуррак"]
    obfuscated += [
        "Д у р а к",
        "m  o  r  o  n",
        "s - t - u - p - i - d",
        "(i. d. i. o. t.)",
    ]
    benign = [
        "idiom",
        "patriot",
        "morning",
        "studio",
        "athletic",
        "table",
        "window",
        "market",
        "история",
    ]
    scores = get_toxicity_scores(
        spark,
        model,
        [sentence(1_000 + n, word) for n, word in enumerate(obfuscated + benign)],
    )
    assert [
        word
        for word, score in zip(obfuscated + benign, scores)
        if score >= TOXICITY_THRESHOLD
    ] == obfuscated


def test_document_score_is_max_span_score_regardless_of_position(spark, model):
    long_text = " ".join(map(sentence, range(40))) * 1_000
    texts = [
        *EDGE_CASE_TEXTS,
        "moron",
        f"{long_text} moron",
        long_text,
        "x" * 200_000,
        "?!",
    ]
    docs = with_extra_columns(
        make_dataframe(spark, [*enumerate(texts), *[(None, "moron")] * 2], TEXT_SCHEMA),
        "verdict",
        "toxicity",
    )
    scored_df = score_toxicity(docs, model)

    def compute_reference_score(text):
        spans = list(
            {
                span
                for word in extract_words((text or "").encode())
                for span in spans_of(word)
            }
        )
        margins = (
            subsequence_kernel(spans, model.landmarks, model.decay) @ model.coefficients
            + model.bias
        )
        return (
            float(1 / (1 + np.exp(-SIGMOID_STEEPNESS * margins.max())))
            if spans
            else 0.0
        )

    expected = [
        (doc_id, compute_reference_score(text))
        for doc_id, text in to_sorted_rows(docs.select("doc_id", "text"))
    ]
    assert_results_equal(scored_df.select("doc_id", "toxicity"), expected, 1e-4)
    worst_word_by_id = dict(to_sorted_rows(scored_df.select("doc_id", "worst_word")))
    assert [worst_word_by_id[n] for n in (0, 1, 7, 8, 11)] == [
        None,
        None,
        "moron",
        "moron",
        None,
    ]
    assert extra_columns_preserved(
        scored_df, "verdict"
    ) and "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("max_spans", [1_000, 0], ids=["broadcast", "salted"])
def test_document_labels_propagate_to_toxic_sentences_despite_near_duplicates_and_label_noise(
    spark, monkeypatch, max_spans
):
    monkeypatch.setattr("tickertone.llm.spans.MAX_BROADCAST_SPANS", max_spans)

    def generate_document(seed, *extra_sentences):
        return " ".join(
            [*map(sentence, range(10 * seed, 10 * seed + 4)), *extra_sentences]
        )

    toxic_texts = [
        generate_document(n, sentence(n, INSULTS[n % 2]), sentence(-n, "stupid"))
        for n in range(12)
    ]
    near_duplicates = [
        generate_document(n, sentence(n, "idiot"), "Zebras graze.")
        for n in range(20, 50)
    ]
    rows = [
        (text, 1)
        for text in (*toxic_texts, *near_duplicates, generate_document(99, "Lovely."))
    ]
    rows += [(generate_document(n), 0) for n in range(100, 200)]
    model = train_toxicity(
        make_dataframe(spark, rows, "body string, label long"),
        "label",
        "body",
        TrainingConfig(max_rounds=2),
    )
    predictions = [
        score >= TOXICITY_THRESHOLD
        for score in get_toxicity_scores(
            spark, model, ["idiot", "moron", "stupid", "zebras", "lovely"]
        )
    ]
    assert predictions == [True, True, True, False, False]


def test_learns_insults_from_small_training_set(spark):
    toxic_texts = ["You are an idiot.", "What a moron!", "This is so stupid."]
    benign_texts = ["You are an artist.", "What a morning!", "This is so kind."]
    train_df = make_dataframe(
        spark,
        [(text, text in toxic_texts) for text in toxic_texts + benign_texts],
        "text string, toxic boolean",
    )
    scores = get_toxicity_scores(
        spark,
        train_toxicity(train_df),
        ["an id-iot", "so stuupid", "you moron", "a kind artist", "what"],
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("rows", [[("idiot", 1)], [("fine", 0)]])
def test_model_trained_on_single_class_predicts_non_toxic(spark, rows):
    assert (
        get_toxicity_scores(
            spark,
            train_toxicity(make_dataframe(spark, rows, "text string, toxic int")),
            ["idiot"],
        )[0]
        < TOXICITY_THRESHOLD
    )


def test_saved_model_reproduces_scores_on_unlabelled_corpus(spark, model, tmp_path):
    texts = [*EDGE_CASE_TEXTS, sentence(1), sentence(2, "id-iot")]
    model.save(spark, f"{tmp_path}/model")
    data_dir = write_table(tmp_path, "documents", enumerate(texts), TEXT_SCHEMA)
    scored_df = document_toxicity(spark, data_dir, model_from=f"{tmp_path}/model")
    assert_results_equal(
        scored_df.select("doc_id", "score"),
        enumerate(get_toxicity_scores(spark, model, texts)),
        0,
    )
    with pytest.raises(FileNotFoundError):
        document_toxicity(spark, data_dir, model_from=f"{tmp_path}/elsewhere")


def test_job_saves_model_when_training_set_is_empty(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABEL_SCHEMA)
    document_toxicity(
        spark,
        write_table(tmp_path, "documents", [], TEXT_SCHEMA),
        model_to=f"{tmp_path}/model",
    )
    assert (
        get_toxicity_scores(
            spark, ToxicityModel.load(spark, f"{tmp_path}/model"), ["idiot"]
        )[0]
        < TOXICITY_THRESHOLD
    )


def test_sample_size_is_capped_per_label(spark):
    labels_df = make_dataframe(
        spark,
        [(n, 1, int(n < 3)) for n in range(50)] * 2 + [(None, 1, 1), (4, 1, None)],
        LABEL_SCHEMA,
    )
    sample_df = sample_labelled_docs(
        with_extra_columns(make_documents(spark, map(str, range(60))), "toxic", "id"),
        labels_df,
        rows_per_label=5,
    )
    assert_results_equal(
        sample_df.groupBy("toxic").count().select("count"), [(3,), (5,)]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    labels = to_sorted_rows(pq.read_table(f"{data_dir}/labels.parquet"))
    result = document_toxicity(spark, data_dir).toArrow()
    rows_by_id = {row[0]: row for row in to_sorted_rows(result)}
    assert len(rows_by_id) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    for doc_id, held_out, score, predicted, _ in rows_by_id.values():
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    confusion_matrix = Counter(
        (toxic, rows_by_id[doc_id][3])
        for doc_id, _, toxic in labels
        if rows_by_id[doc_id][1]
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )

    texts = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    flipped_labels = [
        (doc_id, 0, 1 - toxic if rows_by_id[doc_id][1] else toxic)
        for doc_id, _, toxic in labels
    ]
    assert_results_equal(
        document_toxicity(
            spark, write_table(tmp_path, "labels", flipped_labels, LABEL_SCHEMA)
        ),
        result,
        0,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABEL_SCHEMA)
    assert (
        document_toxicity(
            spark, write_table(tmp_path, "documents", [], TEXT_SCHEMA)
        ).collect()
        == []
    )

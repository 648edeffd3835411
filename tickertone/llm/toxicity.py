"""Score texts for toxicity with a subsequence-kernel support vector machine on Nyström landmarks.

The SVM computes a margin for every short span, and a sentence or text is scored by its maximum margin, so text
length does not dilute the score. It is trained on labelled sentences: all spans of a clean sentence must lie
below the margin, and the witness span of a toxic sentence above it, even with a character inserted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.arrays import as_structs
from tickertone.llm.frames import hash_fraction, unique_column_name, utf8_bytes
from tickertone.llm.nystrom import fit_svm
from tickertone.llm.spans import (
    WORD_CACHE_SIZE,
    extract_sentences,
    count_spans,
    spans_of,
    find_toxic_sentences,
    word_line,
)
from tickertone.llm.subsequences import (
    FILLER,
    subsequence_kernel,
    build_weight_table,
    weighted_similarity,
)
from tickertone.llm.texts import map_texts
from tickertone.session import materialize
from tickertone.sources.tables import VersionedTable

# Log-odds per unit of margin. Maps margins of -1 and +1 to scores of 0.02 and 0.98.
SIGMOID_STEEPNESS = 4.0
MODEL_SCHEMA = (
    "landmarks array<string>, coefficients array<double>, bias double, decay double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters, which also bound the problem size regardless of corpus size.

    About ``rows_per_label`` whole texts per label are sampled by hash. The SVM is fitted on a working set that
    starts with the ``spans_per_round`` most frequent witnesses and clean spans. Each further round, up to
    ``max_rounds``, adds that many hard negatives. Clean spans have a higher misclassification cost because their
    labels are known, while witnesses are inferred. Both costs scale with the log of a span's sentence count.
    """

    rows_per_label: int = 5_000
    n_landmarks: int = 512
    spans_per_round: int = 1_500
    max_rounds: int = 4
    decay: float = 0.6
    toxic_cost: float = 3.0
    clean_cost: float = 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A span's margin is ``bias`` plus the weighted sum of its similarities to the ``landmarks``."""

    landmarks: Sequence[str]
    coefficients: np.ndarray
    bias: float
    decay: float

    def margins(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a function that computes span margins. It holds an 8 MB table, so create it once per task."""
        weight_table = build_weight_table(self.landmarks, self.coefficients, self.decay)
        return (
            lambda spans: weighted_similarity(spans, weight_table, self.decay)
            + self.bias
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``, for scoring unlabelled corpora."""
        row = (
            list(self.landmarks),
            self.coefficients.tolist(),
            float(self.bias),
            float(self.decay),
        )
        VersionedTable(spark, path, []).replace(
            spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the latest fully written version of the model."""
        landmarks, coefficients, bias, decay = (
            VersionedTable(spark, path, []).read().first()
        )
        return cls(landmarks, np.array(coefficients), bias, decay)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    rows_per_label: int = TrainingConfig.rows_per_label,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return texts and labels for up to ``rows_per_label`` ids per label (0 and 1), sampled by hash from ``labels``.

    Only this bounded sample is broadcast, so the documents are read once and never shuffled. Null ids never match.
    """
    valid_labels = (
        labels.select(id_col, F.col(label_col).try_cast("double"))
        .toDF("id", "label")
        .dropna()
        .distinct()
    )
    clean, toxic = (
        valid_labels.filter(f"label = {label}")
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts = (
        docs.select(id_col, text_col)
        .toDF("id", "text")
        .join(F.broadcast(clean.union(toxic)), "id")
    )
    return materialize(texts.select("text", "label"), "labelled-texts").toDF(
        text_col, label_col
    )


def train_toxicity(
    examples: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on texts labelled 1 (toxic) or 0 (clean), which may be single sentences or whole documents.

    Document labels are first propagated to sentences; see ``find_toxic_sentences``. Rows with any other label,
    including null, or without a letter or digit are ignored. Rows are deduplicated, and a sentence that
    occurs under both labels is treated as clean. If no span separates toxic from clean sentences, for example
    when either class is missing, the model classifies everything as clean.
    """
    texts = _sample_by_label(
        examples.select(label_col, utf8_bytes(text_col)).toDF("label", "text"),
        training.rows_per_label,
    )
    exploded = texts.select(
        "label",
        F.xxhash64("text").alias("source"),
        F.explode(extract_sentences("text")).alias("sentence"),
    )
    sentences = materialize(exploded, "sentences")
    span_counts = materialize(count_spans(sentences), "span-counts")

    def collect_top_spans(spans: DataFrame, sort_key: Column) -> dict[str, int]:
        return dict(
            spans.orderBy(sort_key.desc(), "span")
            .select("span", "n")
            .take(training.spans_per_round)
        )

    witness_counts = collect_top_spans(
        find_toxic_sentences(sentences, span_counts)
        .groupBy("witness")
        .count()
        .toDF("span", "n"),
        F.col("n"),
    )
    clean_spans = span_counts.filter("clean > 0").select(
        "span", F.col("clean").alias("n")
    )
    clean_counts = collect_top_spans(clean_spans, F.col("n"))
    model = ToxicityModel([], np.zeros(0), -1.0, training.decay)
    for rounds_left in reversed(
        range(training.max_rounds if witness_counts and clean_counts else 0)
    ):
        model = _fit_model(witness_counts, clean_counts, model, training)
        if rounds_left:
            scored_spans = clean_spans.withColumn(
                "margin", _unseen_span_margin(clean_counts, model)
            )
            clean_counts |= collect_top_spans(
                scored_spans.filter("margin > -1"), F.col("margin")
            )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add each whole text's ``toxicity`` from 0 to 1 and its ``worst_word``, keeping all rows and columns.

    The score increases with the maximum span margin and is 0.5 at margin 0; it is not a calibrated probability.
    Ties for ``worst_word`` go to the first word. A text that is null or has no letter or digit scores 0
    and has a null ``worst_word``. Nothing is shuffled, so ids may be null or duplicated.
    """

    def make_scorer() -> Callable[[list[bytes]], pa.Array]:
        compute_margins = model.margins()
        margin_cache = {}

        def score_batch(texts: list[bytes]) -> pa.Array:
            if len(margin_cache) > WORD_CACHE_SIZE:
                margin_cache.clear()
            word_lists = pc.split_pattern(
                pa.array(map(word_line, texts), pa.large_binary()), b" "
            )
            words = word_lists.flatten().dictionary_encode()
            unique_words = words.dictionary.to_numpy(zero_copy_only=False)
            word_idx = words.indices.to_numpy()
            uncached_words = [word for word in unique_words if word not in margin_cache]
            margin_cache.update(
                zip(uncached_words, _word_margins(uncached_words, compute_margins))
            )
            margins = np.fromiter(map(margin_cache.get, unique_words), float)
            worst_idx = [
                indices[margins[indices].argmax()]
                for indices in np.split(word_idx, word_lists.offsets.to_numpy()[1:-1])
            ]
            worst_words = [
                word.decode(errors="replace") for word in unique_words[worst_idx]
            ]
            return as_structs(
                toxicity=0.5
                + 0.5 * np.tanh(SIGMOID_STEEPNESS / 2 * margins[worst_idx]),
                worst_word=pa.array(
                    worst_words, pa.string(), mask=np.isinf(margins[worst_idx])
                ),
            )

        return score_batch

    temp_col = unique_column_name(docs, "verdict")
    scored_docs = docs.withColumn(
        temp_col, map_texts(make_scorer, "toxicity double, worst_word string", text_col)
    )
    return scored_docs.withColumns(
        {field: F.col(temp_col)[field] for field in ("toxicity", "worst_word")}
    ).drop(temp_col)


def _sample_by_label(examples: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample each label by text hash. Duplicates share a hash, so distinct counts are used to avoid undersampling."""
    label = F.col("label").try_cast("double")
    labelled = examples.filter(label.isin(0, 1)).withColumn("label", label.cast("int"))
    distinct_counts = dict(
        labelled.groupBy("label").agg(F.approx_count_distinct("text")).collect()
    )
    fractions = F.lit(
        [rows_per_label / distinct_counts.get(label, 1) for label in (0, 1)]
    )
    return labelled.filter(hash_fraction("text") < F.get(fractions, "label")).distinct()


def _fit_model(
    witness_counts: Mapping[str, int],
    clean_counts: Mapping[str, int],
    previous_model: ToxicityModel,
    training: TrainingConfig,
) -> ToxicityModel:
    """Fit the SVM, using the most frequent witnesses and the hardest negatives of ``previous_model`` as landmarks."""
    hard_negatives = [
        span
        for _, span in sorted(
            zip(previous_model.margins()(list(clean_counts)), clean_counts),
            reverse=True,
        )
    ]
    landmarks = list(
        dict.fromkeys(
            [*list(witness_counts)[: training.n_landmarks // 2], *hard_negatives]
        )
    )[: training.n_landmarks]
    examples = [
        (span, -1, training.clean_cost * np.log1p(n))
        for span, n in clean_counts.items()
    ]
    for span, n in witness_counts.items():
        cost = training.toxic_cost * np.log1p(n)
        examples.append((span, 1, cost))
        examples += [
            (span[:i] + FILLER + span[i:], 1, cost / len(span))
            for i in range(1, len(span))
        ]
    spans, labels, costs = zip(*examples)
    similarities = subsequence_kernel([*landmarks, *spans], landmarks, training.decay)
    landmark_similarities, similarities = np.split(similarities, [len(landmarks)])
    coefficients, bias = fit_svm(
        similarities, landmark_similarities, np.array(labels), np.array(costs)
    )
    return ToxicityModel(landmarks, coefficients, bias, training.decay)


def _unseen_span_margin(working_set: Mapping[str, int], model: ToxicityModel) -> Column:
    """Return the margin of each ``span``, or null if it is already in the working set."""

    def make_scorer() -> Callable[[list[bytes]], pa.Array]:
        compute_margins = model.margins()

        def score_batch(texts: list[bytes]) -> pa.Array:
            spans = [text.decode() for text in texts]
            return pa.array(
                compute_margins(spans),
                mask=np.array([span in working_set for span in spans]),
            )

        return score_batch

    return map_texts(make_scorer, "double", "span")


def _word_margins(
    words: Sequence[bytes], compute_margins: Callable[[Sequence[str]], np.ndarray]
) -> list[float]:
    spans = list(map(spans_of, words))
    margins = np.full(len(words), -np.inf)
    word_idx = np.repeat(np.arange(len(words)), np.fromiter(map(len, spans), np.int64))
    np.maximum.at(
        margins,
        word_idx,
        compute_margins([span for word_spans in spans for span in word_spans]),
    )
    # Floating-point sums can vary with a word's position in its block, so round to give equal texts equal scores.
    return margins.round(6).tolist()

"""Evaluate the sentiment scorers against human-labelled headlines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import mood_label
from tickertone.operators.scoring import SentimentScorer
from tickertone.plans.inputs import load_full_scorer, load_scorer
from tickertone.sources.landing import read_table

SENTIMENT_LABELS = ("negative", "neutral", "positive")


def scorer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix and metrics of the plain and full scorers against human labels.

    The result always has six rows, one per scorer and label. A metric with a zero denominator is null.
    """
    texts = get_majority_labels(read_table(spark, data_dir, "labelled_headlines"))
    return build_confusion_report(
        texts,
        {
            "plain": load_scorer(spark, data_dir),
            "full": load_full_scorer(spark, data_dir),
        },
    )


def get_majority_labels(annotations_df: DataFrame) -> DataFrame:
    """Return the majority-vote ``label`` for each distinct, non-empty headline, dropping ties."""
    valid_df = annotations_df.filter(
        (F.col("headline") != "") & F.col("label").isin(*SENTIMENT_LABELS)
    )
    vote_counts = [
        F.struct(
            F.count_if(F.col("label") == label).alias("n"), F.lit(label).alias("label")
        )
        for label in SENTIMENT_LABELS
    ]
    by_headline = (
        valid_df.select("label_id", "headline", "label").distinct().groupBy("headline")
    )
    ranked_df = by_headline.agg(
        F.sort_array(F.array(*vote_counts), asc=False).alias("votes")
    )
    first = F.col("votes")[0]
    second = F.col("votes")[1]
    return ranked_df.filter(first["n"] > second["n"]).select(
        "headline", first["label"].alias("label")
    )


def build_confusion_report(
    texts: DataFrame, scorers: Mapping[str, SentimentScorer]
) -> DataFrame:
    """Return prediction counts, recall and precision per scorer and true ``label``, plus each scorer's accuracy."""
    for name, scorer in scorers.items():
        texts = (
            scorer.score(texts)
            .withColumn(name, mood_label(F.col("sentiment")))
            .drop("sentiment")
        )
    combination_counts = texts.groupBy("label", *scorers).count()
    predictions = combination_counts.unpivot(
        ["label", "count"], list(scorers), "scorer", "prediction"
    )
    scorer_names = texts.sparkSession.range(1).select(
        F.explode(F.lit(list(scorers))).alias("scorer")
    )
    scorer_label_grid = scorer_names.withColumn(
        "label", F.explode(F.lit(list(SENTIMENT_LABELS)))
    )

    def count_texts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def select_by_label(*values: Column) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("label") == label, value)
                for label, value in zip(SENTIMENT_LABELS, values)
            ]
        )

    grouped = predictions.unionByName(
        scorer_label_grid, allowMissingColumns=True
    ).groupBy("scorer", "label")
    confusion_matrix = grouped.agg(
        count_texts(F.isnotnull("prediction")).alias("n_texts"),
        *[
            count_texts(F.col("prediction") == label).alias(f"n_{label}")
            for label in SENTIMENT_LABELS
        ],
    )
    scorer, count_cols = Window.partitionBy("scorer"), [
        F.col(f"n_{label}") for label in SENTIMENT_LABELS
    ]
    n_correct = select_by_label(*count_cols)
    n_predicted = select_by_label(*[F.sum(n).over(scorer) for n in count_cols])
    return confusion_matrix.select(
        "*",
        F.try_divide(n_correct, "n_texts").alias("label_recall"),
        F.try_divide(n_correct, n_predicted).alias("label_precision"),
        F.try_divide(
            F.sum(n_correct).over(scorer), F.sum("n_texts").over(scorer)
        ).alias("accuracy"),
    )

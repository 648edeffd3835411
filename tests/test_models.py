"""Tests for the training jobs on synthetic market data with a known signal that a few trees can learn."""

import json
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.market import BAR_COUNTS, TABLES
from tests.support import assert_results_equal, run_sql_definition, make_dataframe
from tickertone import jobs
from tickertone.models.groups import score_groups
from tickertone.models.settings import MODEL_FAMILIES
from tickertone.models.shared import SharedModel
from tickertone.schemas import BAR_KEY, FEATURES

SMALL_MODELS = {
    "gbt": replace(MODEL_FAMILIES["gbt"], n_trees=4),
    "gbt_leaf": replace(MODEL_FAMILIES["gbt_leaf"], n_trees=3),
    "forest": replace(MODEL_FAMILIES["forest"], n_trees=20),
    "sequence": MODEL_FAMILIES["sequence"],
}
STUMP = replace(MODEL_FAMILIES["gbt"], n_trees=1, max_depth=1)


def collect_sorted(df):
    pdf = df.toArrow().to_pandas().sort_values(list(BAR_KEY), ignore_index=True)
    assert not pdf.isna().any().any()
    return pdf


def check_report(report, expected_counts):
    """Check a prediction report for consistency and return its overall accuracy."""
    is_correct = report.prediction == report.target
    assert report.groupby("ticker").size().to_dict() == expected_counts
    assert report.probability.between(0, 1).all()
    assert (report.prediction == (report.probability > 0.5)).all()
    assert report.accuracy.tolist() == approx(
        is_correct.groupby(report.ticker).transform("mean").tolist()
    )
    return is_correct.mean()


def check_trades(trades):
    strategy_returns = (
        trades.groupby("ticker").prediction.shift(fill_value=0) * trades.returns
    )
    assert trades.strategy_return.tolist() == approx(strategy_returns.tolist())
    cumulative_returns = (1 + strategy_returns).groupby(trades.ticker).cumprod() - 1
    assert trades.cumulative_return.tolist() == approx(cumulative_returns.tolist())


def test_scoring_group_without_model_raises(spark):
    samples_df = make_dataframe(
        spark, [("AAA", [1.0])], "ticker string, inputs array<float>"
    )
    with pytest.raises(Exception, match="No model has been fitted for"):
        score_groups(
            STUMP,
            samples_df,
            make_dataframe(spark, [], "ticker string, weights binary"),
            ["ticker"],
        ).collect()


def test_unsupported_max_leaves_raises(features):
    with pytest.raises(ValueError, match="cannot limit the leaves"):
        SharedModel.fit(replace(STUMP, max_leaves=2), features, scale=False)


def test_forest_is_independent_of_default_parallelism(spark, monkeypatch):
    df = spark.range(25_000).selectExpr(
        "string(id) ticker",
        "date'2025-01-01' trade_date",
        "sin(id) x",
        "int(sin(id) > cos(id * id)) target",
    )

    def fit_and_describe_trees(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = SharedModel.fit(
            replace(SMALL_MODELS["forest"], n_trees=2, max_depth=3),
            df,
            columns=["x"],
            scale=False,
        )
        return model.classifier.toDebugString.splitlines()[1:]

    assert fit_and_describe_trees(1) == fit_and_describe_trees(16)


def test_max_rows_samples_all_tickers_and_scores_every_row(features):
    model = SharedModel.fit(SMALL_MODELS["forest"], features, max_rows=250)
    predictions = collect_sorted(model.predict(features))
    assert 200 < model.n_rows < 300 and len(predictions) == sum(BAR_COUNTS.values())
    assert (predictions.prediction == predictions.target).mean() > 0.8


def test_missing_artifacts_and_features_raise_clear_errors(spark, features, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model has been saved"):
        SharedModel.load(spark, str(tmp_path))
    model = SharedModel.fit(SMALL_MODELS["forest"], features)
    with pytest.raises(ValueError, match="Missing column in the features: rsi_14"):
        model.predict(features.drop("rsi_14"))
    replace(model, classifier=None).save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="lacks its classifier"):
        SharedModel.load(spark, str(tmp_path))


def test_holdout_select_evaluates_all_families_on_same_rows(
    spark, market_dir, tmp_path
):
    report = (
        jobs.holdout_select(spark, market_dir, str(tmp_path), SMALL_MODELS)
        .toArrow()
        .to_pandas()
    )
    report = report.set_index("model_type").loc[list(SMALL_MODELS)]
    assert set(report.n_test) == {4 * 23}
    assert report.index[report.is_best].tolist() == [report.accuracy.idxmax()]
    assert report.accuracy.max() > 0.75
    best_model = SharedModel.load(spark, f"{tmp_path}/holdout_winner")
    assert (best_model.settings, best_model.n_rows) == (
        SMALL_MODELS[report.accuracy.idxmax()],
        4 * 96 + 11 + 10,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/test_predictions").count()
        == report.n_test.sum()
    )


def test_ablation_and_feature_importance_detect_sentiment_signal(spark, market_dir):
    ablation = {
        row.feature_set: row
        for row in jobs.sentiment_ablation(spark, market_dir).collect()
    }
    assert {name: row.n_features for name, row in ablation.items()} == {
        "all": 19,
        "prices_only": 16,
        "sentiment_only": 3,
    }
    assert ablation["all"].accuracy > ablation["prices_only"].accuracy + 0.15

    ranking = (
        jobs.feature_importance(spark, market_dir, SMALL_MODELS["forest"])
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranking] == list(range(1, 20))
    assert ranking[0].feature == "sentiment_avg"
    assert sum(row.importance for row in ranking) == approx(1)
    assert {row.feature: row.importance for row in ranking}["volume"] == 0


def test_feature_importance_is_normalized_total_gini_reduction(
    spark, market_dir, features, tmp_path
):
    SharedModel.fit(SMALL_MODELS["forest"], features).classifier.save(
        f"{tmp_path}/forest"
    )
    node_rows = pq.read_table(tmp_path / "forest" / "data").to_pylist()
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }

    def compute_impurity(*node_key):
        n_down, n_up = nodes[node_key]["impurityStats"]
        return 2 * n_down * n_up / (n_down + n_up)

    gains = np.zeros(len(FEATURES))
    for (tree_id, node_id), node in nodes.items():
        if node["leftChild"] >= 0:
            child_impurity = compute_impurity(
                tree_id, node["leftChild"]
            ) + compute_impurity(tree_id, node["rightChild"])
            gains[node["split"]["featureIndex"]] += (
                compute_impurity(tree_id, node_id) - child_impurity
            )
    importance_df = jobs.feature_importance(spark, market_dir, SMALL_MODELS["forest"])
    assert_results_equal(
        importance_df.select("feature", "importance"),
        zip(FEATURES, gains / gains.sum()),
    )


def test_logistic_baseline_matches_newtons_method(spark, market_dir):
    standardized = run_sql_definition(market_dir, "standardize")
    inputs = np.column_stack(
        [standardized["scaled"].to_pylist(), np.ones(standardized.num_rows)]
    )
    penalty, weights = np.diag([0.01] * len(FEATURES) + [0]), np.zeros(
        len(FEATURES) + 1
    )
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (probabilities - standardized["target"].to_numpy()) / len(inputs)
            + penalty @ weights
        )
        hessian = (
            inputs.T * (probabilities * (1 - probabilities)) @ inputs / len(inputs)
            + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    expected = [
        (term, weight, len(inputs))
        for term, weight in zip((*FEATURES, "intercept"), weights)
    ]
    assert_results_equal(
        jobs.logistic_baseline(spark, market_dir), expected, tolerance=1e-5
    )

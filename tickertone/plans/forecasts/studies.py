"""Jobs that evaluate models shared across all tickers and measure the contribution of their features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.functions.series import date_ordered_window, hit_rate
from tickertone.models.samples import RowFilters, filter_rows, with_inputs
from tickertone.models.selection import fit_shared, scored_rows, stack
from tickertone.models.settings import MODEL_FAMILIES, Forest, ModelSettings
from tickertone.models.shared import MAX_TRAINING_ROWS, SharedModel, to_training_vectors
from tickertone.operators.relational import collect_distinct_dates
from tickertone.operators.scaling import fit_scaler
from tickertone.operators.splits import is_last_bar, is_train_by_date
from tickertone.plans.inputs import load_or_materialize_features
from tickertone.schemas import FEATURES, SENTIMENT_FEATURES, SIGNAL_KEY
from tickertone.session import run_in_parallel, get_job_dir, materialize
from tickertone.sources.tables import VersionedTable

FEATURE_SETS = {
    "all": FEATURES,
    "prices_only": tuple(name for name in FEATURES if name not in SENTIMENT_FEATURES),
    "sentiment_only": SENTIMENT_FEATURES,
}


def holdout_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: Mapping[str, ModelSettings] = MODEL_FAMILIES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train each model family on the earlier dates, evaluate all on the same later holdout, and save the best.

    Each family fits one model across all tickers. Predictions are written to ``test_predictions``.
    Boosting scans its rows once per level of every tree, so training sets above ``max_training_rows`` are
    hash-sampled to about that size across all tickers and training dates. Test rows are never sampled.
    """
    job_dir = get_job_dir(spark, "holdout_select", out_dir)
    features = _split_by_date(spark, data_dir)
    is_train = F.col("trains")
    max_lookback = max(settings.lookback for settings in families.values())
    row_filters = RowFilters(
        is_train, is_train, is_scored=~is_train & (F.col("bar_no") > max_lookback)
    )
    models = fit_shared(
        families, features, roles=row_filters, max_rows=max_training_rows
    )

    scored = stack(
        {
            name: scored_rows(model, features, row_filters)
            for name, model in models.items()
        }
    )
    predictions = VersionedTable(
        spark, f"{job_dir}/test_predictions", SIGNAL_KEY
    ).replace(scored.select(*SIGNAL_KEY, "target", "probability", "prediction"))
    metrics = predictions.groupBy("model_type").agg(
        F.count("*").alias("n_test"),
        F.avg("target").alias("up_share"),
        hit_rate().alias("accuracy"),
    )
    accuracy_by_family = {row.model_type: row.accuracy for row in metrics.collect()}
    best_family = (
        max(families, key=accuracy_by_family.get) if accuracy_by_family else None
    )
    if best_family:
        models[best_family].save(spark, f"{job_dir}/holdout_winner")
    return metrics.withColumn("is_best", F.col("model_type").eqNullSafe(best_family))


def sentiment_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = Forest(n_trees=50, min_leaf_rows=20),
) -> DataFrame:
    """Measure the effect of news by training the same classifier on all, price-only and sentiment-only features."""
    features = _split_by_date(spark, data_dir)
    is_train = F.col("trains")
    target = F.col("target")
    train_counts = features.where(is_train).agg(
        F.count("*").alias("n"), F.count_if(target == 1).alias("n_up")
    )
    n_train, n_up = train_counts.first()
    majority_class = int(2 * n_up > n_train)

    def fit_and_predict(feature_cols: Sequence[str]) -> DataFrame:
        model = SharedModel.fit(
            settings, features, RowFilters.holdout(is_train), feature_cols
        )
        return model.predict(features.where(~is_train)).withColumn(
            "n_features", F.lit(len(feature_cols))
        )

    prediction_dfs = run_in_parallel(
        spark,
        [
            partial(fit_and_predict, feature_cols)
            for feature_cols in FEATURE_SETS.values()
        ],
    )
    predictions = stack(dict(zip(FEATURE_SETS, prediction_dfs)), "feature_set")
    return predictions.groupBy("feature_set", "n_features").agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count("*").alias("n_test"),
        F.avg((target == majority_class).cast("int")).alias("baseline_accuracy"),
        hit_rate().alias("accuracy"),
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Forest = MODEL_FAMILIES["forest"]
) -> DataFrame:
    """Rank the features by their share of a random forest's total impurity reduction."""
    forest = SharedModel.fit(settings, load_or_materialize_features(spark, data_dir))
    gains = _compute_impurity_reductions(spark, forest) if forest.n_rows else []
    importances = [gain / (sum(gains) or 1) for gain in gains]
    ranked = sorted(zip(FEATURES, importances), key=lambda pair: -pair[1])
    rows = [
        (name, forest.n_rows, importance, rank)
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return _create_report_df(
        spark, rows, "feature string, n_rows bigint, importance double, place int"
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression on the standardized features as a baseline for the other direction models.

    It minimises the mean log loss plus ``penalty`` times the sum of the squared weights (L2 regularization).
    """
    features = load_or_materialize_features(spark, data_dir)
    rows = []
    n_rows, n_up = features.agg(F.count("*"), F.count_if(F.col("target") == 1)).first()
    if 0 < n_up < n_rows:
        vectors = to_training_vectors(
            with_inputs(features, fit_scaler(features), lookback=0), n_rows
        )
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-9, maxIter=500
        )
        model = estimator.fit(vectors)
        terms = zip((*FEATURES, "intercept"), (*model.coefficients, model.intercept))
        rows = [(term, float(coefficient), n_rows) for term, coefficient in terms]
    return _create_report_df(
        spark, rows, "term string, coefficient double, n_rows bigint"
    )


def _compute_impurity_reductions(
    spark: SparkSession, model: SharedModel
) -> list[float]:
    """Return each feature's split gain, weighted by node row count and summed over all trees.

    MLlib's built-in importance weights all trees equally, and node data is only exposed in a saved model.
    """
    if isinstance(model.classifier, dict):
        return model.classifier["gains"].tolist()
    model_dir = get_job_dir(spark, "tree_nodes")
    model.classifier.save(model_dir)
    split_nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("nodeData.*")
        .where("leftChild >= 0")
    )
    n_rows = F.aggregate(
        "impurityStats", F.lit(0.0), lambda acc, class_count: acc + class_count
    )
    gains = dict(
        split_nodes.groupBy("split.featureIndex")
        .agg(F.sum(F.col("gain") * n_rows))
        .collect()
    )
    return [gains.get(index, 0.0) for index in range(len(model.columns))]


def _split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled feature rows with a ``trains`` split flag, for tickers that start in the training period."""
    features = load_or_materialize_features(spark, data_dir)
    is_train = is_train_by_date(collect_distinct_dates(features))
    features = features.withColumns(
        {"trains": is_train, "bar_no": F.row_number().over(date_ordered_window())}
    )
    starts_in_training = F.first("trains").over(date_ordered_window())
    return materialize(
        filter_rows(features, starts_in_training & ~is_last_bar()), "features"
    )


def _create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of model results, using Arrow to avoid triggering a Spark job."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))

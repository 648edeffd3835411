"""A classifier shared across tickers, saved together with their scalers and the feature order."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.series import date_ordered_window, predicts_up
from tickertone.models.forests import fit_sharded_forest
from tickertone.models.groups import (
    serialize_weights,
    predict_probability,
    deserialize_weights,
)
from tickertone.models.learners import Weights
from tickertone.models.samples import RowFilters, is_sampled, filter_rows, with_inputs
from tickertone.models.settings import (
    NEUTRAL_PROBABILITY,
    Boosting,
    Forest,
    Network,
    ModelSettings,
    ShardedForest,
    settings_to_dict,
    settings_from_dict,
)
from tickertone.models.shards import Shards, boost_in_rounds, train_network
from tickertone.operators.features import feature_array
from tickertone.operators.scaling import fit_scaler
from tickertone.schemas import BAR_KEY, FEATURES, require_columns
from tickertone.session import checkpoint_frame, run_in_parallel, materialize
from tickertone.sources import files
from tickertone.sources.provenance import combine_hashes, content_fingerprint

# Standard training row limit for models that make hundreds of passes over the data.
MAX_TRAINING_ROWS = 2_000_000

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000
SMALL_TASKS = 8

# Tells MLlib that there are two classes even if the training rows contain only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

MODEL_CLASSES = {
    Boosting: GBTClassificationModel,
    Forest: RandomForestClassificationModel,
}


@dataclass(frozen=True)
class SharedModel:
    """A fitted model. With no training rows or a zero boosting rate, it has no classifier and predicts 0.5.

    ``fingerprint`` is the content hash of all feature rows passed to ``fit``.
    """

    settings: ModelSettings
    columns: tuple[str, ...]
    scaler: DataFrame | None
    classifier: Model | Weights | None
    n_rows: int
    fingerprint: str

    @classmethod
    def fit(
        cls,
        settings: ModelSettings,
        features: DataFrame,
        row_filters: RowFilters | None = None,
        columns: Sequence[str] = FEATURES,
        scale: bool = True,
        max_rows: int | None = None,
    ) -> SharedModel:
        """Fit one model for all tickers that predicts ``target`` from ``columns``, standardized per ticker.

        Training data exceeding ``max_rows`` is hash-sampled to about that size; the scaler's input is not sampled.
        With ``scale=False``, tree models use the raw values and can also score unseen tickers.
        """
        return cls.fit_alike(
            [settings], features, row_filters, columns, scale, max_rows
        )[0]

    @classmethod
    def fit_alike(
        cls,
        families: Sequence[ModelSettings],
        features: DataFrame,
        row_filters: RowFilters | None = None,
        columns: Sequence[str] = FEATURES,
        scale: bool = True,
        max_rows: int | None = None,
    ) -> list[SharedModel]:
        """Fit model families with the same ``sampling`` in parallel, scaling, counting and sampling rows only once."""
        if len(set(map(sampling, families))) != 1:
            raise ValueError(
                "Families that share their samples need the same lookback and seed"
            )
        settings = families[0]
        if settings.lookback and not scale:
            raise ValueError("A network needs scaled features")
        require_columns(features, columns, "the features")
        row_filters = row_filters or RowFilters.standard(settings)
        scaler = None
        if scale:
            scaler = materialize(
                fit_scaler(filter_rows(features, row_filters.fits_scaler), columns),
                "scaler",
            )
        has_inputs = (
            F.row_number().over(date_ordered_window()) > settings.lookback
            if settings.lookback
            else F.lit(True)
        )
        hashed_df = features.withColumn(
            "_hash", F.xxhash64(*BAR_KEY, *columns, "target")
        )
        row_metadata = hashed_df.select(
            *BAR_KEY, "_hash", (row_filters.fits_model & has_inputs).alias("trains")
        )
        n_rows, fingerprint = row_metadata.agg(
            F.count_if("trains"), combine_hashes("_hash")
        ).first()
        unfitted = cls(settings, tuple(columns), scaler, None, 0, fingerprint)
        samples = unfitted._with_inputs(
            features.withColumn("trains", row_filters.fits_model)
        ).filter("trains")
        if max_rows and n_rows > max_rows:
            sample_filter = is_sampled(n_rows, max_rows, settings.seed)
            samples, n_rows = (
                samples.filter(sample_filter),
                row_metadata.filter(F.col("trains") & sample_filter).count(),
            )
        classifiers = (
            _fit_classifiers(families, samples, n_rows, len(columns)) if n_rows else {}
        )
        return [
            replace(
                unfitted,
                settings=family,
                classifier=classifiers.get(family),
                n_rows=n_rows,
            )
            for family in families
        ]

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to the rows that the model has inputs for."""
        scored_df = self._score(self._with_inputs(features)).select(
            *features.columns, "probability"
        )
        return scored_df.withColumn("prediction", predicts_up(F.col("probability")))

    def is_fitted_on(self, features: DataFrame) -> bool:
        """Return whether ``features`` matches the rows passed to ``fit``, with none added, removed or restated."""
        require_columns(features, [*self.columns, "target"], "the features")
        return self.fingerprint == content_fingerprint(
            features.select(*BAR_KEY, *self.columns, "target")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save a new version in ``model_dir``; it is visible to ``load`` only once all artifacts are written."""
        version_path = files.next_version_path(spark, model_dir)
        manifest = {
            "settings": settings_to_dict(self.settings),
            "features": self.columns,
            "scaled": self.scaler is not None,
            "n_rows": self.n_rows,
            "fingerprint": self.fingerprint,
        }
        files.write_text(
            spark, f"{version_path}/model.json", json.dumps(manifest, indent=2)
        )
        if self.scaler is not None:
            self.scaler.write.parquet(f"{version_path}/scaler")
        if isinstance(self.classifier, dict):
            files.write_bytes(
                spark, f"{version_path}/classifier", serialize_weights(self.classifier)
            )
        elif self.classifier is not None:
            self.classifier.save(f"{version_path}/classifier")
        files.write_text(spark, f"{version_path}/_SUCCESS", "")

    @staticmethod
    def saved_in(spark: SparkSession, parent_dir: str) -> list[str]:
        """List the names of the subdirectories of ``parent_dir`` that contain a fully saved model."""
        names = {
            path.split("/")[0]
            for path in files.find(spark, parent_dir, "*/version=*/model.json")
        }
        return [
            name
            for name in sorted(names)
            if files.latest_version_path(spark, f"{parent_dir}/{name}")
        ]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SharedModel:
        """Load the latest model in ``model_dir``; a missing artifact raises ``FileNotFoundError``."""
        version_path = files.latest_version_path(spark, model_dir)
        if version_path is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}")

        def require_artifact(name: str) -> str:
            if not files.exists(spark, f"{version_path}/{name}"):
                raise FileNotFoundError(f"The model in {version_path} lacks its {name}")
            return f"{version_path}/{name}"

        manifest = json.loads(files.read_text(spark, require_artifact("model.json")))
        settings = settings_from_dict(manifest["settings"])
        n_rows = manifest["n_rows"]
        scaler = (
            spark.read.parquet(require_artifact("scaler"))
            if manifest["scaled"]
            else None
        )
        if not n_rows or _has_zero_learning_rate(settings):
            classifier = None
        elif _is_sharded(settings):
            classifier = deserialize_weights(
                files.read_bytes(spark, require_artifact("classifier"))
            )
        else:
            classifier = MODEL_CLASSES[type(settings)].load(
                require_artifact("classifier")
            )
        return cls(
            settings,
            tuple(manifest["features"]),
            scaler,
            classifier,
            n_rows,
            manifest["fingerprint"],
        )

    def _with_inputs(self, features: DataFrame) -> DataFrame:
        if self.scaler is not None:
            return with_inputs(features, self.scaler, self.settings.lookback)
        require_columns(features, self.columns, "the features")
        return features.withColumn("inputs", feature_array(self.columns))

    def _score(self, samples: DataFrame) -> DataFrame:
        if self.classifier is None:
            return samples.withColumn("probability", F.lit(NEUTRAL_PROBABILITY))
        if isinstance(self.classifier, dict):
            return samples.withColumn(
                "probability", predict_probability(self.settings, self.classifier)
            )
        scored_df = self.classifier.transform(
            samples.withColumn("features", array_to_vector("inputs"))
        )
        return scored_df.withColumn("probability", vector_to_array("probability")[1])


def sampling(settings: ModelSettings) -> tuple[int, int]:
    """Return the settings that determine a model's training samples."""
    return settings.lookback, settings.seed


def to_training_vectors(samples: DataFrame, n_rows: int) -> DataFrame:
    """Convert the ``inputs`` and ``target`` of ``n_rows`` samples to MLlib's ``features`` and ``label``.

    MLlib seeds its sampling per partition, so rows are partitioned and sorted deterministically for reproducible fits.
    It also scans them repeatedly, so they are checkpointed: losing an executor then requires
    one reread instead of recomputing all features.
    """
    partitioned_df = samples.repartition(
        training_partition_count(n_rows), *BAR_KEY
    ).sortWithinPartitions(*BAR_KEY)
    vectors = partitioned_df.select(
        array_to_vector("inputs").alias("features"),
        F.col("target").cast("double").alias("label", metadata=BINARY_LABEL_METADATA),
    )
    return checkpoint_frame(vectors)


def training_partition_count(n_rows: int) -> int:
    """Derive the partition count from the row count alone, so a seed gives the same model on any cluster."""
    return max(
        1,
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), SMALL_TASKS),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def _has_zero_learning_rate(settings: ModelSettings) -> bool:
    """Check for boosting with a learning rate of 0, which learns nothing from the features and is rejected by MLlib."""
    return isinstance(settings, Boosting) and settings.learning_rate == 0


def _is_sharded(settings: ModelSettings) -> bool:
    return (
        isinstance(settings, ShardedForest)
        if isinstance(settings, Forest)
        else bool(settings.rows_per_shard)
    )


def _fit_classifiers(
    families: Sequence[ModelSettings], samples: DataFrame, n_rows: int, n_features: int
) -> dict[ModelSettings, Model | Weights]:
    """Fit a classifier for each trainable model family. MLlib estimators share one copy of the samples."""
    trainable = [
        settings for settings in families if not _has_zero_learning_rate(settings)
    ]
    vectors = (
        None
        if all(map(_is_sharded, trainable))
        else to_training_vectors(samples, n_rows)
    )

    def fit(settings: ModelSettings) -> Model | Weights:
        if not _is_sharded(settings):
            return _build_estimator(settings).fit(vectors)
        shards = Shards.deal(samples, n_rows, settings.rows_per_shard)
        if isinstance(settings, Network):
            return train_network(
                settings, shards, n_rows, settings.lookback * n_features
            )
        if isinstance(settings, Forest):
            return fit_sharded_forest(settings, shards, n_features)
        return boost_in_rounds(settings, shards, n_features)

    return dict(
        zip(
            trainable,
            run_in_parallel(
                samples.sparkSession, [partial(fit, settings) for settings in trainable]
            ),
        )
    )


def _build_estimator(settings: Boosting | Forest) -> Estimator:
    tree_params = {
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "seed": settings.seed,
    }
    if isinstance(settings, Forest):
        return RandomForestClassifier(
            numTrees=settings.n_trees, featureSubsetStrategy="sqrt", **tree_params
        )
    if settings.max_leaves:
        raise ValueError(
            "MLlib cannot limit the leaves of a tree; set rows_per_shard as well"
        )
    return GBTClassifier(
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        **tree_params,
    )

"""Helpers for partitioning samples, serializing models and scoring rows on executors."""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.models import learners
from tickertone.models.settings import ModelSettings
from tickertone.session import task_count

# Sort keys for training samples, so that the fitted model does not depend on row order after a shuffle.
SAMPLE_ORDER = ("trade_date", "ticker")


def repartition_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to use all cores, even when the data is small."""
    return df.repartition(task_count(df.sparkSession), *keys)


def cast_inputs_to_float(samples: DataFrame) -> DataFrame:
    """Cast ``inputs`` to float32, which halves their size and keeps trees from splitting on rounding noise."""
    return samples.withColumn("inputs", F.col("inputs").cast("array<float>"))


def score_groups(
    settings: ModelSettings, samples: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score each sample with its group's model ``weights``, replacing ``inputs`` with ``probability``."""

    def score_group(rows: pa.Table, model: pa.Table) -> pa.Table:
        probabilities = np.empty(0)
        if rows.num_rows:
            if not model.num_rows:
                raise LookupError(
                    f"No model has been fitted for {rows.select(list(keys))[:1].to_pylist()[0]}"
                )
            probabilities = learners.probability(
                settings,
                deserialize_weights(model["weights"][0].as_py()),
                to_input_matrix(rows["inputs"]),
            )
        return rows.drop_columns("inputs").append_column(
            "probability", pa.array(probabilities)
        )

    # Alias the keys to avoid ambiguous columns when both sides of the cogroup derive from the same DataFrame.
    weights = repartition_by_group(
        models.select(*[F.col(key).alias(key) for key in keys], "weights"), keys
    )
    schema = samples.drop("inputs").schema.toNullable().add("probability", "double")
    return (
        samples.groupBy(*keys)
        .cogroup(weights.groupBy(*keys))
        .applyInArrow(score_group, schema)
    )


def predict_probability(
    settings: ModelSettings, weights: learners.Weights, inputs_col: str = "inputs"
) -> Column:
    """Predict each row's probability with a single model, without a shuffle. The settings bound the model's size."""

    def score(windows: pa.Array) -> pa.Array:
        return pa.array(
            learners.probability(settings, weights, to_input_matrix(windows))
        )

    return F.arrow_udf(score, "double")(F.col(inputs_col).cast("array<float>"))


def to_input_matrix(inputs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a 2D NumPy array."""
    return (
        pc.list_flatten(inputs).to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
    )


def serialize_weights(weights: learners.Weights) -> bytes:
    """Serialize a fitted model for the ``weights`` column as plain arrays, with no pickled code."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **weights)
    return buffer.getvalue()


def deserialize_weights(serialized: bytes) -> learners.Weights:
    """Load model weights from the bytes produced by ``serialize_weights``."""
    return dict(np.load(io.BytesIO(serialized), allow_pickle=False))

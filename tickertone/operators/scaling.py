"""Standardize features within each series.

A scaler is a table with one row per series: its keys, and ``means`` and ``deviations`` as structs
with a field per feature. The field order defines the feature order, so saving the table also
preserves that order. It grows with the number of tickers and is therefore joined, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import FEATURES, TICKER_KEY, require_columns

STATISTIC_COLUMNS = ("means", "deviations")

# A standard deviation this small, relative to the mean, is floating-point noise on a constant feature.
CONSTANT_TOLERANCE = 1e-12


def fit_scaler(
    features: DataFrame,
    columns: Sequence[str] = FEATURES,
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Compute the mean and population standard deviation of ``columns`` for each series."""
    require_columns(features, columns, "the features")
    return features.groupBy(*keys).agg(
        F.struct(*[F.avg(name).alias(name) for name in columns]).alias("means"),
        F.struct(*[F.stddev_pop(name).alias(name) for name in columns]).alias(
            "deviations"
        ),
    )


def feature_order(scaler: DataFrame) -> list[str]:
    """Return the features that a scaler was fitted on, in order."""
    return scaler.schema["means"].dataType.names


def scaler_keys(scaler: DataFrame) -> list[str]:
    """Return the key columns that identify a scaler's series."""
    return [name for name in scaler.columns if name not in STATISTIC_COLUMNS]


def apply_scaler(features: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add ``scaled``, the standardized features in the scaler's order; constant features map to 0.

    Series missing from the scaler are dropped.
    """
    columns = feature_order(scaler)
    keys = scaler_keys(scaler)
    require_columns(features, columns, "the features")
    factors = F.zip_with(F.array("means.*"), F.array("deviations.*"), _scale_factor)
    scaling_params = scaler.select(
        *keys, F.array("means.*").alias("_shift"), factors.alias("_factor")
    )
    shift, factor = F.col("_shift"), F.col("_factor")
    scaled = F.array(
        *[
            (F.col(name).cast("double") - shift[i]) * factor[i]
            for i, name in enumerate(columns)
        ]
    )
    return (
        features.join(scaling_params, keys)
        .withColumn("scaled", scaled)
        .drop("_shift", "_factor")
    )


def _scale_factor(mean: Column, deviation: Column) -> Column:
    has_variance = deviation > CONSTANT_TOLERANCE * F.greatest(F.abs(mean), F.lit(1.0))
    return F.when(has_variance, 1 / deviation).otherwise(0.0)

"""Build model inputs from the feature table and select rows for training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.series import date_ordered_window
from tickertone.models.settings import ModelSettings
from tickertone.operators.features import with_history
from tickertone.operators.scaling import apply_scaler, scaler_keys
from tickertone.operators.splits import series_length, training_size
from tickertone.schemas import BAR_KEY, TICKER_KEY


class RowFilters(NamedTuple):
    """Predicates that select the rows for scaler fitting, model training and evaluation."""

    fits_scaler: Column
    fits_model: Column
    is_scored: Column

    @classmethod
    def standard(
        cls, settings: ModelSettings, keys: Sequence[str] = TICKER_KEY
    ) -> RowFilters:
        """Train and evaluate trees on all rows; evaluate a network on the last 20% of each series.

        The network's scaler is fitted only on rows inside its training windows. A series too short
        for a training window is excluded by all three filters.
        """
        if not settings.lookback:
            return cls(F.lit(True), F.lit(True), F.lit(True))
        sample_no = F.row_number().over(date_ordered_window(keys)) - settings.lookback
        n_training = training_size(series_length(keys) - settings.lookback)
        return cls(
            fits_scaler=(n_training > 0) & (sample_no < n_training),
            fits_model=sample_no.between(1, n_training),
            is_scored=(n_training > 0) & (sample_no > n_training),
        )

    @classmethod
    def holdout(cls, is_train: Column) -> RowFilters:
        """Fit the scaler and model on rows that satisfy ``is_train``, and evaluate on the rest."""
        return cls(is_train, is_train, ~is_train)


def filter_rows(features: DataFrame, condition: Column) -> DataFrame:
    """Filter rows by a condition, which may be a window expression."""
    return features.withColumn("_role", condition).filter("_role").drop("_role")


def is_sampled(n_rows: Column | int, sample_size: int, seed: int) -> Column:
    """Return a predicate that hash-samples about ``sample_size`` rows, or all rows if ``n_rows <= sample_size``."""
    return F.pmod(F.xxhash64(F.lit(seed), *BAR_KEY), F.lit(n_rows)) < sample_size


def with_inputs(features: DataFrame, scaler: DataFrame, lookback: int) -> DataFrame:
    """Add ``inputs``: the row's scaled features or, with a lookback, those of the preceding rows as a flat float array."""
    scaled = apply_scaler(features, scaler)
    if not lookback:
        return scaled.withColumnRenamed("scaled", "inputs")
    windows = with_history(
        scaled, F.col("scaled").cast("array<float>"), lookback, scaler_keys(scaler)
    )
    return windows.withColumn("inputs", F.flatten("history")).drop("scaled", "history")

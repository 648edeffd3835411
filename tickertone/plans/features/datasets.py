"""Jobs that scale, split and window the feature rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.bars import get_bar_keys, is_valid_bar
from tickertone.operators.features import feature_array, with_history
from tickertone.operators.relational import collect_distinct_dates
from tickertone.operators.scaling import apply_scaler, fit_scaler
from tickertone.operators.splits import (
    N_FOLDS,
    assign_folds,
    expanding_folds,
    split_label,
    is_train_by_date,
    is_train_by_series,
)
from tickertone.plans.inputs import (
    load_features,
    load_price_rows,
    load_or_materialize_features,
)
from tickertone.schemas import BAR_KEY, TICKER_KEY
from tickertone.session import get_job_dir
from tickertone.sources.tables import VersionedTable


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler per ticker, then apply the reloaded scaler to all feature rows."""
    features = load_or_materialize_features(spark, data_dir)
    job_dir = get_job_dir(spark, "standardize", out_dir)
    scaler = VersionedTable(spark, f"{job_dir}/scaler", TICKER_KEY).replace(
        fit_scaler(features)
    )
    return apply_scaler(features, scaler).select(*BAR_KEY, "scaled", "target")


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bars 80/20 chronologically, both per ticker and at a cutoff date shared by all tickers."""
    prices = load_price_rows(spark, data_dir)
    calendar = collect_distinct_dates(prices.filter(is_valid_bar()))
    splits = {
        "ticker_split": is_train_by_series(),
        "date_split": is_train_by_date(calendar),
    }
    return get_bar_keys(prices).withColumns(
        {name: split_label(splits[name]) for name in splits}
    )


def time_series_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the bars to expanding-window folds, each with its test period right after its training period."""
    prices = load_price_rows(spark, data_dir)
    folds = expanding_folds(
        collect_distinct_dates(prices.filter(is_valid_bar())), n_folds
    )
    return assign_folds(get_bar_keys(prices), folds).select("fold", *BAR_KEY, "role")


def sequence_windows(
    spark: SparkSession, data_dir: str, lookback: int = 10
) -> DataFrame:
    """Pair each bar's target with the unscaled feature rows of the preceding ``lookback`` bars."""
    windows = with_history(load_features(spark, data_dir), feature_array(), lookback)
    return windows.select(*BAR_KEY, "history", "target")

"""A point-in-time backtest in which each nightly forecast uses only the data landed by then."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.series import date_ordered_window, cumulative_growth
from tickertone.functions.times import utc_midnight
from tickertone.models.samples import filter_rows
from tickertone.models.settings import MODEL_FAMILIES, ModelSettings
from tickertone.models.shared import MAX_TRAINING_ROWS, SharedModel
from tickertone.operators.backtest import final_results
from tickertone.operators.features import derive_features, feature_array
from tickertone.operators.point_in_time import (
    bar_versions,
    bars_as_of,
    nightly_features,
)
from tickertone.operators.relational import repartition_by_ticker
from tickertone.operators.signals import outcomes
from tickertone.operators.splits import is_last_bar
from tickertone.operators.stories import is_valid_story
from tickertone.plans.inputs import load_price_rows, load_scorer
from tickertone.schemas import BAR_KEY, SIGNAL_KEY, STORY_KEY, TICKER_KEY
from tickertone.session import run_in_parallel, get_job_dir, materialize
from tickertone.sources.landing import read_table, get_stored_input_table
from tickertone.sources.tables import VersionedTable


def nightly_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date = date(2025, 7, 1),
    model_type: str = "forest",
    families: Mapping[str, ModelSettings] = MODEL_FAMILIES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Replay nightly forecasts from ``first_date`` using point-in-time data, and evaluate them on final prices.

    A single tree model is trained on the data available before that date. Features are unscaled so that it can
    also score tickers listed later. A bar that had not landed by the end of its trade date gets no forecast.
    The job writes ``replay_model``, ``nightly_features``, ``settled_forecasts`` and ``final_results``. It also
    writes ``model_signals`` and ``price_bars``, so ``signal_accuracy`` and ``backtest_signals`` can read its
    ``out_dir``. For ``max_training_rows``, see ``train_gbt``.
    """
    tree_model_types = [
        name for name, settings in families.items() if not settings.lookback
    ]
    if model_type not in tree_model_types:
        raise ValueError(
            f"Unknown tree model {model_type!r}; use {', '.join(tree_model_types)}"
        )
    job_dir = get_job_dir(spark, "nightly_replay", out_dir)
    cutoff_date = first_date - timedelta(days=1)
    copies_by_story = (
        read_table(spark, data_dir, "headlines")
        .filter(is_valid_story())
        .groupBy(*STORY_KEY)
    )
    stories = load_scorer(spark, data_dir).score(
        copies_by_story.agg(F.min("fetched_at").alias("fetched_at"))
    )
    versions = materialize(
        bar_versions(load_price_rows(spark, data_dir), stories, cutoff_date),
        "bar_versions",
    )
    features_table = VersionedTable(
        spark, f"{job_dir}/nightly_features", BAR_KEY, dated_by="trade_date"
    )

    def train_model() -> None:
        training_bars = bars_as_of(versions, cutoff_date)
        train_df = filter_rows(
            derive_features(
                repartition_by_ticker(training_bars, training_bars.count())
            ),
            ~is_last_bar(),
        )
        model = SharedModel.fit(
            families[model_type], train_df, scale=False, max_rows=max_training_rows
        )
        model.save(spark, f"{job_dir}/replay_model")

    _, features, final_bars = run_in_parallel(
        spark,
        [
            train_model,
            lambda: features_table.replace(nightly_features(versions, first_date)),
            lambda: get_stored_input_table(spark, job_dir, "price_bars").replace(
                bars_as_of(versions).drop("sentiment_avg")
            ),
        ],
    )
    forecasts = SharedModel.load(spark, f"{job_dir}/replay_model").predict(features)
    final_bars = repartition_by_ticker(final_bars, final_bars.count())
    evaluated_forecasts = VersionedTable(
        spark, f"{job_dir}/settled_forecasts", BAR_KEY
    ).replace(with_realized_returns(forecasts, final_bars))
    get_stored_input_table(spark, job_dir, "model_signals").replace(
        to_model_signals(evaluated_forecasts, model_type)
    )
    VersionedTable(spark, f"{job_dir}/final_results", TICKER_KEY).replace(
        final_results(evaluated_forecasts)
    )
    return evaluated_forecasts


def with_realized_returns(forecasts: DataFrame, final_bars: DataFrame) -> DataFrame:
    """Add each forecast's realized next-bar return and the cumulative return from going long on up predictions."""
    strategy_return = F.col("prediction") * F.coalesce("next_return", F.lit(0.0))
    return forecasts.join(outcomes(final_bars).hint("merge"), list(BAR_KEY)).select(
        *BAR_KEY,
        feature_array().alias("features"),
        "probability",
        "prediction",
        "next_return",
        (cumulative_growth(strategy_return, date_ordered_window()) - 1).alias(
            "cumulative_return"
        ),
    )


def to_model_signals(forecasts: DataFrame, model_type: str) -> DataFrame:
    """Convert forecasts to ``model_signals`` rows, with ``scored_at`` set to UTC midnight after the trade date."""
    return forecasts.withColumn("model_type", F.lit(model_type)).select(
        F.xxhash64(*SIGNAL_KEY).alias("signal_id"),
        *SIGNAL_KEY,
        "probability",
        utc_midnight(F.date_add("trade_date", 1)).alias("scored_at"),
    )

"""Streaming jobs that generate forecasts and monitor their accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickertone.models.settings import MODEL_FAMILIES, ModelSettings, settings_to_dict
from tickertone.models.shared import MAX_TRAINING_ROWS, SharedModel
from tickertone.operators.bars import is_valid_bar
from tickertone.operators.features import FEATURE_EMA_SPANS, build_features
from tickertone.operators.relational import collect_distinct_dates, filter_by_watchlist
from tickertone.operators.signals import (
    SCORING_ORDER,
    daily_hit_rates,
    grade_signals,
    outcomes,
    valid_signals,
)
from tickertone.operators.stores import SeriesStore, get_min_date, upsert_latest
from tickertone.plans.inputs import (
    load_bars,
    load_closes,
    load_daily_sentiment,
    pin_lexicon,
)
from tickertone.schemas import BAR_KEY, LANDED_SCHEMAS, NEWS_DAY_KEY, SIGNAL_KEY
from tickertone.session import get_job_dir, materialize
from tickertone.sources.landing import stream_table
from tickertone.sources.provenance import pin_provenance
from tickertone.sources.tables import VersionedTable
from tickertone.streaming.runner import run_available_now, foreach_batch

FORECASTS_SCHEMA = "ticker string, trade_date date, adj_close double, probability double, prediction int"
HIT_RATES_SCHEMA = (
    "model_type string, trade_date date, n_pending bigint, n_scored bigint, n_correct bigint,"
    " accuracy double"
)


def stream_signal_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily hit rate per model type as new and revised forecasts arrive."""
    job_dir = get_job_dir(spark, "stream_signal_accuracy", out_dir)
    schema = LANDED_SCHEMAS["model_signals"]
    latest_signals = VersionedTable(
        spark, f"{job_dir}/signals", SIGNAL_KEY, schema, "trade_date"
    )
    key = ["model_type", "trade_date"]
    table = VersionedTable(spark, f"{job_dir}/live_hit_rates", key, HIT_RATES_SCHEMA)
    bar_outcomes = VersionedTable(
        spark, get_job_dir(spark, "outcomes"), BAR_KEY, dated_by="trade_date"
    )
    bar_outcomes.replace(outcomes(load_closes(spark, data_dir)))
    signal_stream = stream_table(spark, data_dir, "model_signals", job_dir)
    run_available_now(
        spark, hit_rates_writer(signal_stream, bar_outcomes, latest_signals, table)
    )
    return table.read()


def hit_rates_writer(
    model_signals: DataFrame,
    bar_outcomes: VersionedTable,
    latest_signals: VersionedTable,
    table: VersionedTable,
) -> DataStreamWriter:
    """Build a writer that upserts each batch into ``latest_signals`` and recomputes hit rates for its dates."""

    def process_batch(batch: DataFrame) -> None:
        signals = valid_signals(batch)
        upsert_latest(latest_signals, signals, SCORING_ORDER)
        days = collect_distinct_dates(signals)
        table.upsert(
            daily_hit_rates(
                grade_signals(
                    latest_signals.read_days(days), bar_outcomes.read_days(days)
                )
            )
        )

    return foreach_batch(model_signals, process_batch, f"{table.path}/_progress")


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live_from: date = date(2025, 7, 1),
    settings: ModelSettings = MODEL_FAMILIES["gbt"],
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Maintain a forecast for each bar on or after ``live_from``, recomputing it when its history changes.

    If ``out_dir`` has no ``live_model``, one is first trained on the earlier bars. Training data larger than
    ``max_training_rows`` is hash-sampled to about that size across all tickers and dates. An output directory
    initialized with a different lexicon, ``live_from`` or ``settings`` is rejected.
    """
    job_dir = get_job_dir(spark, "stream_predict", out_dir)
    pin_lexicon(spark, data_dir, job_dir)
    pin_provenance(
        spark, job_dir, live_from=live_from, settings=settings_to_dict(settings)
    )
    daily_sentiment = VersionedTable(
        spark, get_job_dir(spark, "daily_moods"), NEWS_DAY_KEY, dated_by="news_date"
    )
    daily_sentiment.replace(load_daily_sentiment(spark, data_dir))
    if "live_model" not in SharedModel.saved_in(spark, job_dir):
        features = build_features(load_bars(spark, data_dir), daily_sentiment.read())
        training_features = materialize(
            features.filter(F.col("trade_date") < live_from), "features"
        )
        fitted_model = SharedModel.fit(
            settings, training_features, max_rows=max_training_rows
        )
        fitted_model.save(spark, f"{job_dir}/live_model")
    model = SharedModel.load(spark, f"{job_dir}/live_model")
    table = VersionedTable(
        spark, f"{job_dir}/live_forecasts", BAR_KEY, FORECASTS_SCHEMA, "trade_date"
    )
    bar_stream = stream_table(spark, data_dir, "price_bars", job_dir)
    store = SeriesStore(spark, job_dir, FEATURE_EMA_SPANS)
    run_available_now(
        spark,
        forecasts_writer(bar_stream, daily_sentiment, model, live_from, store, table),
    )
    return table.read()


def forecasts_writer(
    price_bars: DataFrame,
    daily_sentiment: VersionedTable,
    model: SharedModel,
    live_from: date,
    store: SeriesStore,
    table: VersionedTable,
) -> DataStreamWriter:
    """Build a writer that merges each batch into ``store`` and scores live bars whose features may have changed."""
    needs_scoring = F.col("affected") & (F.col("trade_date") >= live_from)

    def process_batch(batch: DataFrame) -> None:
        store.merge(batch)
        bars = store.advance(batch.filter(is_valid_bar()))
        affected_tickers = bars.filter(needs_scoring).select("ticker").distinct()
        features = build_features(
            filter_by_watchlist(bars, affected_tickers),
            filter_by_watchlist(
                daily_sentiment.read_since(get_min_date(bars)), affected_tickers
            ),
        )
        table.upsert(model.predict(features.filter(needs_scoring)))

    return foreach_batch(price_bars, process_batch, f"{table.path}/_progress")

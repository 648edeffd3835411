"""Incrementally refresh each ticker's features, model and forecast when its inputs change.

The *input record* stores a digest of every bar and story a build read, and of each resulting model.
A ticker's digest covers its bars, the stories on those dates, and the lexicon. Its feature rows and
its model both store that digest, so each can be checked for staleness independently.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.series import hit_rate
from tickertone.models.per_series import SeriesModels, training_series, waves
from tickertone.models.settings import ModelSettings, settings_to_dict
from tickertone.operators.features import build_features
from tickertone.operators.relational import filter_by_watchlist
from tickertone.operators.scoring import SentimentScorer
from tickertone.operators.stores import FEATURE_FIELDS
from tickertone.operators.stories import aggregate_daily_sentiment, news_date
from tickertone.schemas import BAR_KEY, BAR_VALUES, TICKER_KEY
from tickertone.session import run_in_parallel, materialize
from tickertone.sources.provenance import content_fingerprint
from tickertone.sources.tables import VersionedTable

RECORD_KEY = (*BAR_KEY, "kind", "digest")
VERSION_KEY = ["ticker", "digest"]
CHANGE_COUNT_COLUMNS = ("n_bars", "n_new_bars", "n_restated_bars", "n_new_stories")


class TickerModelStore:
    """Manage a folder's ``input_record``, ``ticker_features``, ``ticker_models`` and ``ticker_forecasts`` tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ModelSettings,
        lexicon: DataFrame,
    ) -> None:
        if settings.lookback:
            raise ValueError(
                "Only tree models are refreshed, as a short series has no network"
            )
        record_schema = "ticker string, trade_date date, kind string, digest long"
        features_schema = (
            f"ticker string, trade_date date, {FEATURE_FIELDS}, target int, digest long"
        )
        self.spark = spark
        self.scorer = SentimentScorer(lexicon)
        self.lexicon_fingerprint = content_fingerprint(lexicon)
        self.record = VersionedTable(
            spark, f"{folder}/input_record", RECORD_KEY, record_schema
        )
        self.features = VersionedTable(
            spark, f"{folder}/ticker_features", BAR_KEY, features_schema
        )
        self.models = SeriesModels(spark, f"{folder}/ticker_models", settings)
        self.forecasts = VersionedTable(spark, f"{folder}/ticker_forecasts", TICKER_KEY)

    def refresh(
        self, bars: DataFrame, stories: DataFrame, tickers_per_batch: int | None = None
    ) -> DataFrame:
        """Rebuild stale features and models from the current bars and deduplicated stories, and publish all forecasts.

        Return one row per ticker with its ``status`` and ``CHANGE_COUNT_COLUMNS`` relative to the last completed
        build, its model's in-sample ``accuracy`` and its latest forecast. The input record is written last, so
        retrying an interrupted run fits only the remaining tickers and returns the same report. A ticker whose
        fit fails has no forecast.
        """
        bars, stories = run_in_parallel(
            self.spark,
            [
                lambda: materialize(bars, "bars"),
                lambda: materialize(stories, "stories"),
            ],
        )
        current_record = build_input_record(bars, stories)
        previous_record = self.record.read()
        changes = materialize(
            self._with_status(
                detect_changes(previous_record, current_record), previous_record
            ),
            "changes",
        )
        features = self._updated_features(changes.select(VERSION_KEY), bars, stories)
        if (
            not (pending := self.models.pending(features)).isEmpty()
            or not self.models.table.exists()
        ):
            for [batch] in waves([pending], TICKER_KEY, tickers_per_batch):
                self.models.fit_series(training_series(batch, self.models.settings))
        report = self.forecasts.replace(
            changes.join(self.newest_forecasts(features), "ticker", "left")
        )
        model_digests = report.filter(F.isnotnull("probability")).select(
            "ticker", F.lit("model").alias("kind"), self._model_digest().alias("digest")
        )
        self.record.replace(
            current_record.unionByName(model_digests, allowMissingColumns=True)
        )
        return report

    def newest_forecasts(self, features: DataFrame) -> DataFrame:
        """Return each ticker's accuracy and latest prediction, skipping stored models fitted on different inputs."""
        latest = F.max(F.struct("trade_date", "probability", "prediction")).alias(
            "newest"
        )
        forecasts = (
            self.models.predict(features)
            .groupBy(VERSION_KEY)
            .agg(hit_rate().alias("accuracy"), latest)
        )
        # Materialize first, or the join would be pushed down to the feature rows and cause an extra shuffle.
        current = materialize(forecasts, "calls").join(
            self.models.fitted(), VERSION_KEY, "left_semi"
        )
        return current.select("ticker", "accuracy", "newest.*")

    def _model_digest(self) -> Column:
        return F.xxhash64(
            "digest", F.lit(json.dumps(settings_to_dict(self.models.settings)))
        )

    def _with_status(self, changes: DataFrame, previous_record: DataFrame) -> DataFrame:
        saved_digests = previous_record.filter("kind = 'model'").select(
            "ticker", F.col("digest").alias("saved")
        )
        with_digest = changes.withColumn(
            "digest", F.xxhash64("digest", F.lit(self.lexicon_fingerprint))
        )
        status = F.when(F.isnull("saved"), "new").when(
            F.col("saved") == self._model_digest(), "current"
        )
        return (
            with_digest.join(saved_digests, "ticker", "left")
            .withColumn("status", status.otherwise("stale"))
            .drop("saved")
        )

    def _updated_features(
        self, versions: DataFrame, bars: DataFrame, stories: DataFrame
    ) -> DataFrame:
        """Return the stored features for ``versions``, rebuilding only tickers whose digest is not yet stored."""
        stored = self.features.read()
        outdated = materialize(
            versions.join(stored, VERSION_KEY, "left_anti"), "outdated"
        )
        if not outdated.isEmpty():
            affected_bars = bars.join(outdated, "ticker")
            rebuilt = build_features(
                affected_bars,
                aggregate_daily_sentiment(
                    self.scorer.score(filter_by_watchlist(stories, outdated))
                ),
            )
            return self.features.replace(
                rebuilt.unionByName(stored.join(versions, VERSION_KEY, "left_semi"))
            )
        return stored.join(versions, VERSION_KEY, "left_semi")


def build_input_record(bars: DataFrame, stories: DataFrame) -> DataFrame:
    """Compute a digest of each bar and story. As in the features, a missing price or volume counts as 0."""
    bar_digest = F.xxhash64("trade_date", *BAR_VALUES)
    story_digest = F.xxhash64("published_at", "headline")
    bar_records = bars.fillna(0, list(BAR_VALUES)).select(
        *BAR_KEY, F.lit("bar"), bar_digest
    )
    return bar_records.union(
        stories.select("ticker", news_date(), F.lit("story"), story_digest)
    ).toDF(*RECORD_KEY)


def detect_changes(previous_record: DataFrame, current_record: DataFrame) -> DataFrame:
    """Return ``CHANGE_COUNT_COLUMNS`` and a ``digest`` for each ticker with bars in ``current_record``.

    The digest covers the ticker's bars and the stories on those dates. Records are aggregated by item and then
    by day to avoid skew from tickers with a high news volume.
    """
    in_current = F.col("now")
    in_previous = F.col("before")
    is_bar = F.col("kind") == "bar"
    combined = current_record.withColumn("now", F.lit(True)).union(
        previous_record.withColumn("now", F.lit(False))
    )
    items = combined.groupBy(*RECORD_KEY).agg(
        F.bool_or(in_current).alias("now"), F.bool_or(~in_current).alias("before")
    )
    daily_changes = items.groupBy(*BAR_KEY).agg(
        F.bool_or(is_bar & in_current).alias("has_bar"),
        F.bool_or(is_bar & in_previous).alias("had_bar"),
        F.bool_or(is_bar & in_previous & ~in_current).alias("restated"),
        F.count_if(~is_bar & in_current & ~in_previous).alias("n_new_stories"),
        F.bit_xor(F.when(in_current, F.col("digest"))).alias("digest"),
    )
    return (
        daily_changes.filter("has_bar")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(~F.col("had_bar")).alias("n_new_bars"),
            F.count_if("restated").alias("n_restated_bars"),
            F.sum("n_new_stories").alias("n_new_stories"),
            F.bit_xor("digest").alias("digest"),
        )
    )

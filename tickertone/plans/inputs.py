"""Loaders for the cleaned inputs shared across jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.informal import informal_rules
from tickertone.models.settings import AUTO
from tickertone.operators.bars import get_latest_bars
from tickertone.operators.features import build_features
from tickertone.operators.relational import filter_by_watchlist
from tickertone.operators.scoring import SentimentScorer
from tickertone.operators.signals import current_signals, grade_signals, outcomes
from tickertone.operators.stories import aggregate_daily_sentiment, deduplicate_stories
from tickertone.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DEFAULT_END,
    DEFAULT_START,
    STORY_KEY,
)
from tickertone.session import materialize
from tickertone.sources.landing import has_table, read_table, get_stored_input_table
from tickertone.sources.provenance import (
    find_changed_tables,
    content_fingerprint,
    pin_provenance,
    raise_or_warn_stale,
)
from tickertone.sources.tables import VersionedTable

FEATURE_INPUTS = ("price_bars", "headlines", "lexicon")

# Unicode defines fewer than 6,000 emoji, including all variants.
MAX_EMOJI = 20_000


def load_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloaded price rows, raising if the ticker, date or adjusted close column is missing."""
    return read_table(
        spark, data_dir, "price_bars", required=("ticker", "trade_date", "adj_close")
    )


def load_bars(
    spark: SparkSession, data_dir: str, value_cols: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Load the latest bar for each ticker and day."""
    return get_latest_bars(load_price_rows(spark, data_dir), value_cols)


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest bars with only the adjusted close, to avoid reading or shuffling other price columns."""
    return load_bars(spark, data_dir, ["adj_close"])


def load_scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    """Build a sentiment scorer from the landed lexicon."""
    return SentimentScorer(read_table(spark, data_dir, "lexicon"))


def pin_lexicon(spark: SparkSession, data_dir: str, job_dir: str) -> None:
    """Pin the lexicon fingerprint for ``job_dir``, failing if its existing scores used a different lexicon."""
    pin_provenance(
        spark,
        job_dir,
        lexicon=content_fingerprint(read_table(spark, data_dir, "lexicon")),
    )


def load_pinned_scorer(
    spark: SparkSession, data_dir: str, job_dir: str
) -> SentimentScorer:
    """Build the scorer for a job that incrementally writes scores to ``job_dir``; see ``pin_lexicon``."""
    pin_lexicon(spark, data_dir, job_dir)
    return load_scorer(spark, data_dir)


def load_full_scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    """Build a word-level scorer that applies all special-case rules and keeps every lexicon entry.

    If the tables exist, ``informal_lexicon`` adds emoticons and words missing from the lexicon, and
    ``emoji_names`` provides emoji descriptions.
    """
    lexicon, informal_lexicon = _load_lexicons(spark, data_dir)
    return SentimentScorer(
        _extend_lexicon(lexicon, informal_lexicon),
        informal_rules(_load_emoji_names(spark, data_dir), phrase_words=1),
    )


def load_informal_scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    """Build the full scorer for message boards: ``informal_lexicon`` takes precedence and its phrases are scored."""
    lexicon, informal_lexicon = _load_lexicons(spark, data_dir)
    return SentimentScorer(
        _extend_lexicon(informal_lexicon, lexicon),
        informal_rules(_load_emoji_names(spark, data_dir)),
    )


def load_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of archived stories by ticker and day.

    If ``data_dir`` has no lexicon, any scores that an upstream job stored with the stories are reused.
    """
    headlines_table = get_stored_input_table(spark, data_dir, "headlines")
    if (
        not has_table(spark, data_dir, "lexicon")
        and headlines_table.exists()
        and "sentiment" in headlines_table.read().columns
    ):
        return aggregate_daily_sentiment(
            headlines_table.read().dropDuplicates(list(STORY_KEY))
        )
    stories = deduplicate_stories(read_table(spark, data_dir, "headlines"))
    return aggregate_daily_sentiment(load_scorer(spark, data_dir).score(stories))


def load_features(spark: SparkSession, data_dir: str, fill: bool = True) -> DataFrame:
    """Build the feature rows for all tickers. Without a headlines table, all sentiment is 0."""
    daily_sentiment = (
        load_daily_sentiment(spark, data_dir)
        if has_table(spark, data_dir, "headlines")
        else None
    )
    return build_features(load_bars(spark, data_dir), daily_sentiment, fill)


def get_feature_table(
    spark: SparkSession, base_dir: str, input_snapshot: Mapping | None = None
) -> VersionedTable:
    """Return the feature table in ``base_dir``. For writes, pass an input snapshot from ``snapshot_landed_tables``."""
    return VersionedTable(
        spark,
        f"{base_dir}/feature_table",
        BAR_KEY,
        note=input_snapshot and json.dumps(input_snapshot),
    )


def load_or_materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table stored in ``data_dir``, or materialize the features for this job if there is none.

    A stored table is rejected as stale if the landed files it was built from have changed.
    """
    table = get_feature_table(spark, data_dir)
    if not table.exists():
        return materialize(load_features(spark, data_dir), "features")
    if (snapshot_json := table.stored_note()) and (
        changed_tables := find_changed_tables(spark, json.loads(snapshot_json))
    ):
        raise_or_warn_stale(
            spark,
            f"The feature table in {data_dir} was built before {' and '.join(changed_tables)} changed",
        )
    return table.read().drop("file_id")


def load_or_compute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``load_or_materialize_features`` without materializing, for jobs that read them once.

    When the features are computed, downstream windows partitioned by ticker need no extra shuffle.
    """
    is_stored = get_feature_table(spark, data_dir).exists()
    return (
        load_or_materialize_features(spark, data_dir)
        if is_stored
        else load_features(spark, data_dir)
    )


def filter_to_watchlist(df: DataFrame, data_dir: str) -> DataFrame:
    """Filter ``df`` to the tickers on the landed watchlist."""
    return filter_by_watchlist(df, read_table(df.sparkSession, data_dir, "watchlist"))


def load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current forecast for each ticker, model type and day."""
    return current_signals(read_table(spark, data_dir, "model_signals"))


def load_signals_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current forecasts that have a matching bar, joined to their realized outcomes."""
    return grade_signals(
        load_signals(spark, data_dir), outcomes(load_closes(spark, data_dir))
    )


def with_default_arguments(requests: DataFrame) -> DataFrame:
    """Fill null run request arguments with their defaults."""
    defaults = {
        "start_date": DEFAULT_START,
        "end_date": DEFAULT_END,
        "model_type": AUTO,
        "backtest": False,
    }
    return requests.withColumns(
        {name: F.coalesce(name, F.lit(defaults[name])) for name in defaults}
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run requests with default arguments applied."""
    return with_default_arguments(read_table(spark, data_dir, "run_requests"))


def _load_lexicons(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lexicon = read_table(spark, data_dir, "lexicon")
    if not has_table(spark, data_dir, "informal_lexicon"):
        return lexicon, lexicon.limit(0)
    return lexicon, read_table(spark, data_dir, "informal_lexicon")


def _extend_lexicon(lexicon: DataFrame, fallback_lexicon: DataFrame) -> DataFrame:
    return lexicon.unionByName(fallback_lexicon.join(lexicon, "token", "left_anti"))


def _load_emoji_names(spark: SparkSession, data_dir: str) -> dict[str, str]:
    if not has_table(spark, data_dir, "emoji_names"):
        return {}
    names = (
        read_table(spark, data_dir, "emoji_names")
        .filter(F.col("emoji") != "")
        .take(MAX_EMOJI + 1)
    )
    if len(names) > MAX_EMOJI:
        raise ValueError("emoji_names has far more rows than there are emoji")
    return dict(names)

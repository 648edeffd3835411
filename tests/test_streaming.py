"""Streaming jobs converge to the batch result regardless of file order or interruptions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.awkward import TABLES
from tests.support import (
    assert_results_equal,
    day,
    run_sql_definition,
    write_landing_tables,
    write_landing_file,
    stopping_at,
)
from tickertone import jobs
from tickertone.models.settings import Boosting
from tickertone.models.shared import SharedModel
from tickertone.operators.scoring import MAX_INLINE_TOKENS
from tickertone.plans.inputs import load_or_materialize_features
from tickertone.streaming.news import get_unreadable_responses_table

STREAMED_TABLES = {
    "price_upsert": ["price_bars"],
    "news_store_merge": ["headlines"],
    "stream_news_ingest": ["news_responses"],
    "stream_daily_sentiment": ["headlines"],
    "stream_indicators": ["price_bars"],
    "stream_sentiment_join": ["price_bars", "headlines"],
    "stream_cashtag_windows": ["social_posts"],
    "stream_signal_accuracy": ["model_signals"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restart_handles_late_and_duplicate_rows_in_month_old_file(
    spark, awkward_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    job = getattr(jobs, name)
    shuffled = {
        table: random.Random(5).sample(rows, len(rows))
        for table, rows in TABLES.items()
    }
    for table, rows in shuffled.items():
        write_landing_file(
            data_dir,
            table,
            "first",
            rows[::2] if table in STREAMED_TABLES[name] else rows,
        )
    job(spark, str(data_dir), f"{tmp_path}/out")

    for table in STREAMED_TABLES[name]:
        write_landing_file(
            data_dir,
            table,
            "second",
            shuffled[table][1::2] + shuffled[table][::4],
            days_old=31,
        )
    assert_results_equal(
        job(spark, str(data_dir), f"{tmp_path}/out"),
        run_sql_definition(awkward_dir, name),
    )


def test_forecasts_match_batch_predictions_after_interruption_and_late_file(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    bars = TABLES["price_bars"]
    for table, rows in (TABLES | {"price_bars": bars[::2]}).items():
        write_landing_file(data_dir, table, "first", rows)
    args = (spark, str(data_dir), str(tmp_path), day(15), Boosting(n_trees=4))
    jobs.stream_predict(*args)
    write_landing_file(data_dir, "price_bars", "second", bars[1::2], days_old=31)
    with stopping_at("live_forecasts"):
        jobs.stream_predict(*args)
    forecasts = jobs.stream_predict(*args)

    live_features = load_or_materialize_features(spark, str(data_dir)).filter(
        F.col("trade_date") >= day(15)
    )
    batch_predictions = SharedModel.load(spark, f"{tmp_path}/live_model").predict(
        live_features
    )
    assert_results_equal(forecasts, batch_predictions.select(*forecasts.columns), 0)
    assert len(list(tmp_path.glob("live_model/version=*"))) == 1
    assert {path.name for path in tmp_path.glob("live_forecasts/*/*/month=*")} == {
        "month=202501",
        "month=202502",
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_news_ingest",
        "stream_daily_sentiment",
        "stream_sentiment_join",
        "stream_cashtag_windows",
    ],
)
def test_supports_lexicon_too_large_to_inline(spark, awkward_dir, tmp_path, name):
    filler = [(f"filler{n}", "valence", 1.0) for n in range(MAX_INLINE_TOKENS)]
    for table, rows in (TABLES | {"lexicon": filler + TABLES["lexicon"]}).items():
        write_landing_file(tmp_path, table, "all", rows)
    assert_results_equal(
        getattr(jobs, name)(spark, str(tmp_path)), run_sql_definition(awkward_dir, name)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_sentiment", "live_daily_sentiment"),
        ("stream_indicators", "live_indicators"),
    ],
)
def test_recovers_from_mid_batch_interruption(
    spark, awkward_dir, tmp_path, name, table
):
    job = getattr(jobs, name)
    with stopping_at(table, after=1):
        job(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        job(spark, awkward_dir, str(tmp_path)), run_sql_definition(awkward_dir, name)
    )
    assert not spark.streams.active


def test_single_file_source_is_reprocessed_after_it_grows(spark, awkward_dir, tmp_path):
    for rows in (TABLES["price_bars"][::2], TABLES["price_bars"]):
        result = jobs.price_upsert(
            spark,
            write_landing_tables(tmp_path / "data", price_bars=rows),
            f"{tmp_path}/out",
        )
    assert_results_equal(result, run_sql_definition(awkward_dir, "price_upsert"))


def test_unreadable_responses_are_quarantined_once(spark, awkward_dir, tmp_path):
    jobs.stream_news_ingest(spark, awkward_dir, str(tmp_path))
    assert_results_equal(
        get_unreadable_responses_table(spark, str(tmp_path))
        .read()
        .drop("raw", "fetch_date"),
        jobs.response_rejects(spark, awkward_dir).filter("pos = -1").drop("pos"),
    )

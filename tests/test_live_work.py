"""Check that streaming prediction computes only the features and state required for live bars."""

from unittest.mock import Mock

from tests.support import (
    LEXICON,
    assert_results_equal,
    make_bar_rows,
    day,
    write_landing_tables,
)
from tickertone import jobs
from tickertone.models.settings import Boosting
from tickertone.schemas import BAR_KEY
from tickertone.streaming import forecasts


def test_builds_features_only_for_live_tickers_and_stores_only_required_emas(
    spark, tmp_path, monkeypatch
):
    prices = [1.0 + n % 3 for n in range(30)]
    data_dir = write_landing_tables(
        tmp_path,
        lexicon=LEXICON,
        price_bars=make_bar_rows("LIVE", prices)
        + make_bar_rows("GONE", prices[:20], 30),
    )
    monkeypatch.setattr(
        forecasts,
        "build_features",
        build_features_spy := Mock(wraps=forecasts.build_features),
    )
    result = jobs.stream_predict(
        spark, data_dir, f"{tmp_path}/out", day(20), Boosting(learning_rate=0.0)
    )
    assert_results_equal(
        result.select(*BAR_KEY), [("LIVE", day(n)) for n in range(20, 30)]
    )
    _, *batch_calls = build_features_spy.call_args_list
    assert {row.ticker for call in batch_calls for row in call.args[0].collect()} == {
        "LIVE"
    }
    stored_columns = spark.read.parquet(f"{tmp_path}/out/averages").columns
    assert [name for name in stored_columns if name.startswith("ema_")] == [
        "ema_5",
        "ema_10",
    ]

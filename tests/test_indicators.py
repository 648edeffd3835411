import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import assert_results_equal, make_bars_df, day, values
from tickertone.operators.features import build_features
from tickertone.operators.indicators import (
    with_bollinger_bands,
    with_ema,
    with_indicators,
)

RANDOM_WALK_PRICES = (
    100 * np.exp(np.random.default_rng(1).normal(0, 0.02, 5_000).cumsum())
).tolist()


def test_ema_matches_pandas_over_long_history(spark):
    spans = (2, 3, 26, 2_000)
    ema_df = with_ema(
        make_bars_df(
            spark, A=RANDOM_WALK_PRICES, B=RANDOM_WALK_PRICES[::-1]
        ).repartition(5),
        spans,
    ).where("ticker = 'A'")
    for span in spans:
        expected = (
            pd.Series(RANDOM_WALK_PRICES).ewm(span=span, adjust=False).mean().tolist()
        )
        assert values(ema_df, f"ema_{span}") == approx(expected, rel=1e-12)


def test_ema_span_below_two_raises(spark):
    with pytest.raises(ValueError, match="at least 2"):
        with_ema(make_bars_df(spark, A=[1.0]), [1])


@pytest.mark.parametrize(
    ("steps", "rsi_7", "rsi_14"),
    [
        ([1, 1], 99.9999, 100),
        ([-1, -1], 0, 0),
        ([0, 0], 0, None),
        ([2, -1], 72.727226, 66.666667),
    ],
)
def test_rsi_warm_up_and_limits(spark, steps, rsi_7, rsi_14):
    bars = make_bars_df(spark, A=np.cumsum([100.0, *steps * 7]).tolist())
    assert values(with_indicators(bars), "rsi_7")[:8] == approx([None] * 7 + [rsi_7])
    assert values(build_features(bars, fill=False), "rsi_14") == approx(
        [None] * 14 + [rsi_14]
    )


def test_ema_and_bollinger_bands_exactly_equal_constant_price(spark):
    constant_price_df = with_indicators(
        with_bollinger_bands(make_bars_df(spark, A=[0.1] * 21))
    )
    last_bar = constant_price_df.where(constant_price_df.trade_date == day(20))
    indicators = last_bar.select(
        "lower_band", "middle_band", "upper_band", "ema_5", "macd"
    )
    assert_results_equal(indicators, [(0.1, 0.1, 0.1, 0.1, 0.0)], tolerance=0)


def test_indicators_are_unaffected_by_future_bars_and_other_tickers(spark):
    baseline_df = with_indicators(
        with_bollinger_bands(make_bars_df(spark, A=RANDOM_WALK_PRICES[:300]))
    )
    extended_df = with_indicators(
        with_bollinger_bands(
            make_bars_df(
                spark, A=RANDOM_WALK_PRICES[:600], B=RANDOM_WALK_PRICES[900:999]
            )
        )
    )
    assert_results_equal(
        extended_df.where(f"ticker = 'A' and trade_date < '{day(300)}'"),
        baseline_df,
        tolerance=0,
    )


def test_indicators_support_custom_price_column_with_nulls(spark):
    bars = make_bars_df(spark, A=[1.0, None, 3.0, 5.0]).withColumnRenamed(
        "adj_close", "open_price"
    )
    result = with_indicators(bars, "open_price")
    assert values(result, "sma_3") == [None, None, None, 3.0]
    assert values(result, "ema_3") == approx([1.0, None, 2.0, 3.5])
    with pytest.raises(ValueError, match="adj_close"):
        with_indicators(bars)

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import (
    make_arrow_table,
    make_bar_rows,
    make_bars_df,
    day,
    make_dataframe,
    values,
)
from tickertone import jobs
from tickertone.operators.features import (
    build_features,
    drop_incomplete_rows,
    with_history,
)
from tickertone.operators.scaling import apply_scaler, feature_order, fit_scaler
from tickertone.operators.splits import (
    assign_folds,
    expanding_folds,
    is_train_by_date,
    is_train_by_series,
)
from tickertone.schemas import FEATURES
from tickertone.sources.tables import VersionedTable


@pytest.fixture(scope="module")
def six_bars(spark):
    """Build features for six trading days, with news on three of them and on a Saturday."""
    prices = {2: 100.0, 3: 110.0, 6: 99.0, 7: 99.0, 8: 108.9, 10: 119.79}
    sentiment_scores = {2: 0.3, 3: -0.4, 4: 0.9, 7: 0.2}

    def make_january_df(values_by_day, columns):
        return make_dataframe(
            spark,
            [("A", date(2025, 1, n), values_by_day[n]) for n in values_by_day],
            f"ticker string, {columns}",
        )

    return build_features(
        make_january_df(prices, "trade_date date, adj_close double"),
        make_january_df(sentiment_scores, "news_date date, sentiment_avg double"),
        fill=False,
    )


def test_features_match_manually_calculated_values(six_bars):
    assert values(six_bars, "returns") == approx([None, 0.1, -0.1, 0, 0.1, 0.1])
    assert values(six_bars, "volatility_5") == approx([None] * 5 + [0.0894427])
    assert values(six_bars, "sentiment_avg") == [0.3, -0.4, 0, 0.2, 0, 0]
    assert values(six_bars, "sentiment_2") == [None, None, 0.3, -0.4, 0, 0.2]
    assert values(six_bars, "target") == [1, 0, 0, 1, 1, 0]


def test_missing_price_columns_get_defaults(six_bars):
    assert values(six_bars, "close_price") == values(six_bars, "adj_close")
    assert values(six_bars, "volume") == [None] * 6


def test_drop_incomplete_rows_checks_only_required_features(six_bars):
    assert values(drop_incomplete_rows(six_bars, ["sma_5"]), "sma_10") == [0, 0]
    assert drop_incomplete_rows(six_bars).isEmpty()


@pytest.mark.parametrize("column", ["trade_date", "adj_close"])
def test_missing_date_or_price_column_raises(spark, tmp_path, column):
    bars = make_arrow_table(make_bar_rows("A", [1.0]), "price_bars").drop_columns(
        column
    )
    pq.write_table(bars, tmp_path / "price_bars.parquet")
    with pytest.raises(ValueError, match=f"Missing column in price_bars: {column}"):
        jobs.feature_table(spark, str(tmp_path))


def test_sentiment_defaults_to_zero_without_news_table(spark, tmp_path):
    pq.write_table(
        make_arrow_table(make_bar_rows("A", [1.0, 2.0]), "price_bars"),
        tmp_path / "price_bars.parquet",
    )
    assert values(jobs.feature_table(spark, str(tmp_path)), "sentiment_avg") == [0, 0]


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    bars = make_bars_df(spark, A=[1.0, 2.0, 3.0], B=[0.1] * 3, C=[9.0])
    scaled = apply_scaler(bars, fit_scaler(bars, ["adj_close"]))
    assert [row[0] for row in values(scaled, "scaled")] == approx(
        [-1.224745, 0, 1.224745, 0, 0, 0, 0]
    )


def test_saved_scaler_preserves_feature_order(spark, awkward_dir, tmp_path):
    jobs.standardize(spark, awkward_dir, str(tmp_path))
    assert feature_order(
        VersionedTable(spark, f"{tmp_path}/scaler", ["ticker"]).read()
    ) == list(FEATURES)


def test_history_window_excludes_current_row(spark):
    windows = with_history(
        make_bars_df(spark, A=[1.0, 2.0, 3.0, 4.0], B=[8.0, 9.0]), F.col("adj_close"), 2
    )
    assert values(windows, "history") == [[1.0, 2.0], [2.0, 3.0]]


def test_eleven_rows_split_into_eight_train_and_three_test(spark):
    bars = make_bars_df(spark, A=[1.0] * 11, B=[1.0]).withColumns(
        {
            "own": is_train_by_series(),
            "shared": is_train_by_date([day(n) for n in range(11)]),
        }
    )
    assert values(bars, "own") == [True] * 8 + [False] * 3 + [False]
    assert values(bars, "shared") == [True] * 8 + [False] * 3 + [True]


def test_folds_expand_and_require_six_dates(spark):
    folds = expanding_folds([day(n) for n in range(20)])
    assert [fold[1:] for fold in folds] == [
        (day(n), day(n + 2)) for n in (5, 8, 11, 14, 17)
    ]
    assert assign_folds(
        make_bars_df(spark, A=[1.0] * 5), expanding_folds([day(n) for n in range(5)])
    ).isEmpty()

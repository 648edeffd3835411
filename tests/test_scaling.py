"""Tests that feature scaling uses plain column arithmetic, which supports Spark code generation."""

from pytest import approx

from tickertone.operators.scaling import apply_scaler, fit_scaler


def test_scaler_standardizes_without_higher_order_transform(spark):
    df = spark.range(2).selectExpr("'AAA' ticker", "id * 4 volume", "7d close_price")
    scaled_df = apply_scaler(df, fit_scaler(df, ["volume", "close_price"]))
    assert sorted(row.scaled for row in scaled_df.collect()) == [
        approx([-1, 0]),
        approx([1, 0]),
    ]
    assert (
        "transform(" not in scaled_df._jdf.queryExecution().optimizedPlan().toString()
    )

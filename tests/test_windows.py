"""Sliding windows are built without running ``collect_list`` for each bar."""

from pyspark.sql import functions as F

from tests.support import assert_results_equal, make_bars_df
from tickertone.functions.series import date_ordered_window
from tickertone.operators.features import with_history


def test_with_history_matches_collect_list_without_using_it(spark):
    bars_df = make_bars_df(
        spark, A=[1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0, 8.0], B=[8.0, 9.0], C=[None] * 4
    )
    history_df = with_history(bars_df, F.col("adj_close"), 2)
    collected_df = bars_df.withColumn(
        "history",
        F.collect_list("adj_close").over(date_ordered_window().rowsBetween(-2, -1)),
    )
    assert_results_equal(history_df, collected_df.filter("size(history) = 2"), 0)
    assert (
        "collect_list"
        not in history_df._jdf.queryExecution().optimizedPlan().toString()
    )

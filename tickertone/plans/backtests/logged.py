"""Jobs that evaluate logged, precomputed forecasts.

Only the latest valid forecast per ticker, model type and date is used, and only if that date has
a bar. A run covers one ticker and model type, from its first such forecast to its last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.operators.backtest import (
    choose_then_trade,
    portfolio_curve,
    risk_report,
    signal_results,
    signal_runs,
    trade,
)
from tickertone.operators.signals import confusion, is_best
from tickertone.plans.inputs import (
    load_closes,
    load_signals_with_outcomes,
    load_signals,
)
from tickertone.schemas import MODEL_KEY, SIGNAL_KEY


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each run's up and down predictions."""
    return confusion(load_signals_with_outcomes(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model type with the highest forecast accuracy for each ticker."""
    candidates = signal_accuracy(spark, data_dir).withColumns(
        {
            "won": is_best("accuracy"),
            "n_candidates": F.count("*").over(Window.partitionBy("ticker")),
        }
    )
    return candidates.filter("won").select(
        *MODEL_KEY, "n_scored", "accuracy", "n_candidates"
    )


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's compounded return from going long for one bar after every up prediction."""
    return signal_results(load_signals_with_outcomes(spark, data_dir)).drop(
        "threshold_pct"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds_pct: Sequence[int] = range(30, 75, 5)
) -> DataFrame:
    """Run all backtests at each probability threshold and aggregate by model type and threshold."""
    runs = signal_results(load_signals_with_outcomes(spark, data_dir), thresholds_pct)
    return runs.groupBy("model_type", "threshold_pct").agg(
        F.count("*").alias("n_runs"),
        F.sum("n_long").alias("n_long"),
        F.avg("cumulative_return").alias("mean_return"),
        F.min("cumulative_return").alias("worst_return"),
        F.max("cumulative_return").alias("best_return"),
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's position, strategy return and equity per bar."""
    trades = _simulate_trades(spark, data_dir)
    return trades.select(
        *SIGNAL_KEY, "returns", "position", "strategy_return", "equity"
    )


def backtest_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's return versus buy-and-hold, maximum drawdown, volatility and trades."""
    return risk_report(_simulate_trades(spark, data_dir), MODEL_KEY).drop(
        "n_bars", "n_long"
    )


def portfolio_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each model type's runs into an equal-weighted portfolio, with the market curve as a benchmark."""
    return portfolio_curve(_simulate_trades(spark, data_dir))


def select_then_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticker's model type on earlier forecasts and backtest it out of sample on later ones."""
    return choose_then_trade(load_signals_with_outcomes(spark, data_dir))


def _simulate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade(
        signal_runs(load_signals(spark, data_dir), load_closes(spark, data_dir)),
        MODEL_KEY,
    )

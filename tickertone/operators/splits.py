"""Chronological splits and folds. Rows are never split at random, which prevents look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.series import date_ordered_window, unbounded_window
from tickertone.schemas import TICKER_KEY

N_FOLDS = 5


class Fold(NamedTuple):
    """A fold that trains on dates before ``test_from`` and tests from that date through ``test_until``."""

    number: int
    test_from: date
    test_until: date

    def trains(self) -> Column:
        """Return whether a row is in the fold's training set."""
        return F.col("trade_date") < self.test_from

    def tests(self) -> Column:
        """Return whether a row is in the fold's test set."""
        return F.col("trade_date").between(self.test_from, self.test_until)


def training_size(n_rows: Column) -> Column:
    """Return the training set size: 80% of ``n_rows``, rounded down."""
    return F.floor(4 * n_rows / 5)


def series_length(keys: Sequence[str] = TICKER_KEY) -> Column:
    """Return the number of rows in each row's series."""
    return F.count("*").over(unbounded_window(date_ordered_window(keys)))


def is_train_by_series(keys: Sequence[str] = TICKER_KEY) -> Column:
    """Return whether a row is in the first 80% of its series."""
    return F.row_number().over(date_ordered_window(keys)) <= training_size(
        series_length(keys)
    )


def is_train_by_date(calendar: Sequence[date]) -> Column:
    """Return whether a row's date is in the first 80% of a calendar shared by all tickers."""
    if not calendar:
        return F.lit(False)
    return F.col("trade_date") < calendar[4 * len(calendar) // 5]


def is_last_bar(keys: Sequence[str] = TICKER_KEY) -> Column:
    """Return whether a row is the last in its series and therefore has no known outcome yet."""
    return F.lead("trade_date").over(date_ordered_window(keys)).isNull()


def split_label(is_train: Column) -> Column:
    """Return ``train`` where ``is_train`` is true, otherwise ``test``."""
    return F.when(is_train, "train").otherwise("test")


def expanding_folds(calendar: Sequence[date], n_folds: int = N_FOLDS) -> list[Fold]:
    """Build folds with equal-length test periods at the end of the calendar, or none if it is too short."""
    test_size = len(calendar) // (n_folds + 1)
    if test_size == 0:
        return []
    test_starts = range(len(calendar) - n_folds * test_size, len(calendar), test_size)
    return [
        Fold(number, calendar[start], calendar[start + test_size - 1])
        for number, start in enumerate(test_starts)
    ]


def assign_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with its train or test ``role``."""
    assignments = [
        F.struct(
            F.lit(fold.number),
            F.when(fold.trains(), "train").when(fold.tests(), "test"),
        )
        for fold in folds
    ]
    assignment_array = F.array(*assignments).cast(
        "array<struct<fold: int, role: string>>"
    )
    return df.select("*", F.inline(assignment_array)).filter(F.isnotnull("role"))

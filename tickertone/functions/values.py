"""Expressions for parsing and ranking scalar values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept Java literals such as "1d" and "0x1p3".
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*+|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    return F.when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as an exact 64-bit integer, truncating any fraction; null if invalid or out of range."""
    return F.when(
        text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,18)").try_cast("bigint")
    )


def preference_rank(name: Column, preferred: Sequence[str]) -> Column:
    """Return the zero-based index of ``name`` in ``preferred``. Unlisted names tie for last."""
    ranks = [
        F.when(name == candidate, rank) for rank, candidate in enumerate(preferred)
    ]
    return F.coalesce(*ranks, F.lit(len(preferred)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside an array function,
    which would make processing long texts quadratic. Aggregating an empty array passes the initial
    value straight to the finish function, which is the cheapest way to bind a value to a variable.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)

"""Window expressions over price series.

A series has one row per date, so its partition size is bounded by the date range no matter how often
its bars were downloaded. Window frames are measured in bars, not calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.schemas import TICKER_KEY

UP_THRESHOLD = 0.5


def date_ordered_window(keys: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending trade date."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first bar through the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rolling(
    agg_func: Callable[[Column], Column], value: Column, n: int, window: WindowSpec
) -> Column:
    """Apply ``agg_func`` over the last ``n`` rows, returning null unless there are ``n`` non-null values."""
    rolling_window = window.rowsBetween(1 - n, Window.currentRow)
    return F.when(
        F.count(value).over(rolling_window) == n, agg_func(value).over(rolling_window)
    )


def price_change(price: Column, window: WindowSpec) -> Column:
    """Return the price difference from the previous bar, or null on the first bar."""
    return price - F.lag(price).over(window)


def simple_return(price: Column, window: WindowSpec) -> Column:
    """Compute the simple return since the previous bar, or null on the first bar."""
    return F.try_divide(price, F.lag(price).over(window)) - 1


def forward_return(price: Column, window: WindowSpec, horizon: int = 1) -> Column:
    """Compute the return over the next ``horizon`` bars, or null if the series ends sooner."""
    return F.try_divide(F.lead(price, horizon).over(window), price) - 1


def direction_label(price: Column, window: WindowSpec, horizon: int = 1) -> Column:
    """Return 1 if the price is higher ``horizon`` bars later, or 0 if it is not or the series ends sooner."""
    return F.when(F.lead(price, horizon).over(window) > price, 1).otherwise(0)


def gain(change: Column) -> Column:
    """Clip negative changes to 0. Nulls are preserved so that warm-up periods are not shortened."""
    return F.when(change < 0, 0.0).otherwise(change)


def loss(change: Column) -> Column:
    """Return the magnitude of a negative change, or 0 for a positive one."""
    return gain(-change)


def rsi(change: Column, n: int, window: WindowSpec) -> Column:
    """Compute RSI as gains in percent of the last ``n`` absolute changes. Flat prices yield null."""
    total_gain = rolling(F.sum, gain(change), n, window)
    return 100 * F.try_divide(total_gain, rolling(F.sum, F.abs(change), n, window))


def guarded_rsi(
    change: Column, n: int, window: WindowSpec, epsilon: float = 1e-6
) -> Column:
    """Compute RSI with ``epsilon`` added to the average loss, so that flat prices yield 0."""
    avg_gain = rolling(F.avg, gain(change), n, window)
    avg_loss = rolling(F.avg, loss(change), n, window)
    return 100 - 100 / (1 + avg_gain / (avg_loss + epsilon))


def predicts_up(
    probability: Column, threshold: Column | float = UP_THRESHOLD
) -> Column:
    """Return 1 if ``probability`` is strictly above ``threshold``, otherwise 0 (including for null)."""
    return F.when(probability > threshold, 1).otherwise(0)


def hit_rate() -> Column:
    """Return an aggregate for the fraction of rows where ``prediction`` equals ``target``."""
    return F.avg((F.col("prediction") == F.col("target")).cast("int"))


def compound_return(returns: Column) -> Column:
    """Aggregate the non-null ``returns`` into a compound return, or 0 if there are none."""
    return F.coalesce(F.product(1 + returns), F.lit(1.0)) - 1


def cumulative_growth(returns: Column, window: WindowSpec) -> Column:
    """Return the cumulative growth factor through the current bar."""
    return F.product(1 + returns).over(expanding_window(window))

"""Technical indicators. All of them are window functions that share one shuffle by series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.series import (
    date_ordered_window,
    guarded_rsi,
    price_change,
    rolling,
    expanding_window,
)
from tickertone.schemas import TICKER_KEY, require_columns

EMA_BLOCK = 256


def with_ema(
    bars: DataFrame,
    spans: Sequence[int],
    price_col: str = "adj_close",
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``ema_<span>``: the first price, then ``a * price + (1 - a) * previous``, a = 2/(span+1).

    Spark has no recursive window, but with ``d = 1 - a`` the EMA equals the price minus the sum
    of all changes so far, each weighted by ``d ** (age + 1)``. Dividing each change by ``d ** row_index``
    turns that into a running sum. These weights would overflow on a long series, so the sum restarts
    every ``EMA_BLOCK`` bars and the final values of earlier blocks are carried forward. No history is truncated.

    To resume partway through a series, the bars may include a ``known_ema_<span>`` column. Its value on
    the first bar seeds the EMA, unless it is null.
    """
    if min(spans) < 2:
        raise ValueError("An exponential average needs a span of at least 2")
    window = date_ordered_window(keys)
    row_index = F.row_number().over(window) - 1
    offset = F.col("_offset")
    block_window = expanding_window(date_ordered_window([*keys, "_block"]))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block", "trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    decays = {span: 1 - 2 / (span + 1) for span in spans}

    def compute_block_gap(decay: float) -> Column:
        weighted_sum = F.sum(F.col("_step") / F.pow(decay, offset)).over(block_window)
        return weighted_sum * F.pow(decay, offset + 1)

    def compute_ema(gap: Column, decay: float) -> Column:
        block_end_gaps = F.collect_list(F.when(offset == EMA_BLOCK - 1, gap)).over(
            preceding_window
        )
        carryover = F.aggregate(
            block_end_gaps, F.lit(0.0), lambda acc, x: acc * decay**EMA_BLOCK + x
        )
        return F.col(price_col) - gap - carryover * F.pow(decay, offset + 1)

    def compute_seed_term(span: int) -> Column | float:
        if f"known_ema_{span}" not in bars.columns:
            return 0.0
        seed_delta = F.first(F.col(f"known_ema_{span}") - F.col(price_col)).over(
            expanding_window(window)
        )
        return F.coalesce(seed_delta, F.lit(0.0)) * F.pow(
            decays[span], F.col("_block") * EMA_BLOCK + offset
        )

    helper_cols = {
        "_block": F.floor(row_index / EMA_BLOCK),
        "_offset": row_index % EMA_BLOCK,
        "_step": F.coalesce(price_change(F.col(price_col), window), F.lit(0.0)),
    }
    gap_cols = {
        f"_gap_{span}": compute_block_gap(decay) for span, decay in decays.items()
    }
    ema_cols = {
        f"ema_{span}": compute_ema(F.col(f"_gap_{span}"), decays[span])
        + compute_seed_term(span)
        for span in spans
    }
    return (
        bars.withColumns(helper_cols)
        .withColumns(gap_cols)
        .withColumns(ema_cols)
        .drop(*helper_cols, *gap_cols)
    )


def with_indicators(
    bars: DataFrame, price_col: str = "adj_close", keys: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add 3- and 5-bar simple and exponential moving averages, the 7-bar RSI and the 12/26 MACD.

    Values are null until their window is full. A bar with a null ``price_col`` gets null indicators and is
    excluded from the windows of other bars.
    """
    require_columns(bars, [*keys, "trade_date", price_col], "the bars")
    partition_keys = [*keys, "_priced"]
    window = date_ordered_window(partition_keys)
    rolling_df = (
        bars.withColumn("_priced", F.isnotnull(price_col))
        .withColumn("_change", price_change(F.col(price_col), window))
        .withColumns(
            {
                "sma_3": rolling(F.avg, F.col(price_col), 3, window),
                "sma_5": rolling(F.avg, F.col(price_col), 5, window),
                "rsi_7": guarded_rsi(F.col("_change"), 7, window),
            }
        )
    )
    macd = (F.col("ema_12") - F.col("ema_26")).alias("macd")
    ema_df = with_ema(rolling_df, (3, 5, 12, 26), price_col, partition_keys)
    return ema_df.select(
        *bars.columns, "sma_3", "sma_5", "ema_3", "ema_5", "rsi_7", macd
    )


def with_bollinger_bands(
    bars: DataFrame,
    period: int = 20,
    n_stddevs: float = 2.0,
    price_col: str = "adj_close",
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add the ``period``-bar moving average and bands ``n_stddevs`` population standard deviations around it."""
    require_columns(bars, [*keys, "trade_date", price_col], "the bars")
    window = date_ordered_window(keys)
    rolling_stats = {
        "_mean": rolling(F.avg, F.col(price_col), period, window),
        "_spread": n_stddevs * rolling(F.stddev_pop, F.col(price_col), period, window),
    }
    spread = F.col("_spread")
    # Floating-point error from summing equal prices could put a halted ticker's price outside its zero-width bands.
    middle = F.when(spread == 0, F.col(price_col)).otherwise(F.col("_mean"))
    bands = {
        "middle_band": middle,
        "upper_band": middle + spread,
        "lower_band": middle - spread,
    }
    return bars.withColumns(rolling_stats).withColumns(bands).drop(*rolling_stats)

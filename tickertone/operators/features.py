"""Build the feature table: prices, indicators, news sentiment, lags and the next bar's direction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.series import (
    date_ordered_window,
    direction_label,
    price_change,
    rolling,
    rsi,
    simple_return,
)
from tickertone.operators.indicators import with_ema
from tickertone.operators.stories import with_same_day_sentiment
from tickertone.schemas import FEATURES, PRICE_COLUMNS, TICKER_KEY, require_columns

FEATURE_EMA_SPANS = (5, 10)


def build_features(
    bars: DataFrame, daily: DataFrame | None = None, fill: bool = True
) -> DataFrame:
    """Return one row per bar with the ``FEATURES`` and ``target`` columns.

    ``daily`` holds ``sentiment_avg`` by ticker and ``news_date``. Sentiment defaults to 0 on days without news.
    """
    require_columns(bars, ["ticker", "trade_date", "adj_close"], "the bars")
    return derive_features(
        bars if daily is None else with_same_day_sentiment(bars, daily), fill=fill
    )


def derive_features(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEY, fill: bool = True
) -> DataFrame:
    """Compute the features of each series, using the bars' ``sentiment_avg`` column if present.

    With ``fill``, nulls in warm-up rows and missing prices are replaced with 0. ``target`` is 1 if the
    next bar closes higher; the last bar of a series is labeled 0 although its outcome is unknown.
    """
    window = date_ordered_window(keys)
    price = F.col("adj_close")
    returns = F.col("returns")
    sentiment = F.col("sentiment_avg")
    returns_df = _add_missing_columns(bars).withColumns(
        {
            "sentiment_avg": F.coalesce(sentiment, F.lit(0.0)),
            "_change": price_change(price, window),
            "returns": simple_return(price, window),
            "target": direction_label(price, window),
        }
    )
    rolling_df = returns_df.withColumns(
        {
            "sma_5": rolling(F.avg, price, 5, window),
            "sma_10": rolling(F.avg, price, 10, window),
            "rsi_14": rsi(F.col("_change"), 14, window),
            "volatility_5": rolling(F.stddev_samp, returns, 5, window),
            "volatility_10": rolling(F.stddev_samp, returns, 10, window),
            "returns_1": F.lag(returns, 1).over(window),
            "returns_2": F.lag(returns, 2).over(window),
            "sentiment_1": F.lag(sentiment, 1).over(window),
            "sentiment_2": F.lag(sentiment, 2).over(window),
        }
    )
    passthrough_cols = [
        name for name in bars.columns if name not in (*FEATURES, "target")
    ]
    features = with_ema(rolling_df, FEATURE_EMA_SPANS, keys=keys).select(
        *passthrough_cols, *FEATURES, "target"
    )
    return fill_missing(features) if fill else features


def _add_missing_columns(bars: DataFrame) -> DataFrame:
    """Add any missing optional columns; ``close_price`` defaults to the adjusted close."""
    defaults = {
        name: F.lit(None).cast("double") for name in (*PRICE_COLUMNS, "sentiment_avg")
    }
    defaults |= {
        "close_price": F.col("adj_close"),
        "volume": F.lit(None).cast("bigint"),
    }
    existing_cols = bars.columns
    return bars.select(
        "*",
        *[defaults[name].alias(name) for name in defaults if name not in existing_cols],
    )


def fill_missing(features: DataFrame) -> DataFrame:
    """Replace missing features with 0."""
    return features.fillna(0, subset=list(FEATURES))


def drop_incomplete_rows(
    unfilled_df: DataFrame, required_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with a missing value in ``required_cols`` and fill other missing features with 0."""
    require_columns(unfilled_df, required_cols, "the features")
    return fill_missing(unfilled_df.dropna(subset=list(required_cols)))


def feature_array(columns: Sequence[str] = FEATURES) -> Column:
    """Combine ``columns`` into one array of doubles."""
    return F.array(*columns).cast("array<double>")


def with_history(
    features: DataFrame,
    row_expr: Column,
    lookback: int,
    keys: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``history``: ``row_expr`` for the previous ``lookback`` bars, oldest first, excluding the current bar.

    Bars without a full lookback window are dropped.
    """
    if lookback < 1:
        raise ValueError("The lookback must be at least 1")
    window = date_ordered_window(keys)
    # Use lags because a sliding ``collect_list`` would copy the values into a new list for every bar.
    history = F.array(
        *[F.lag("_row", offset).over(window) for offset in range(lookback, 0, -1)]
    )
    n_preceding = F.count("_row").over(window.rowsBetween(-lookback, -1))
    history_df = features.withColumn("_row", row_expr).withColumns(
        {"history": history, "_n_earlier": n_preceding}
    )
    return history_df.filter(F.col("_n_earlier") == lookback).drop("_row", "_n_earlier")

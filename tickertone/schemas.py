"""Schemas of the landed tables, plus the keys and column lists shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

LANDED_SCHEMAS = {
    "watchlist": "ticker string, company string",
    "lexicon": "token string, kind string, weight double",
    "price_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double,"
        " low_price double, close_price double, adj_close double, volume bigint,"
        " fetched_at timestamp"
    ),
    "price_files": "file_id bigint, ticker string, csv_text string, fetched_at timestamp",
    "news_responses": (
        "response_id bigint, ticker string, provider string, payload string, fetched_at timestamp"
    ),
    "headlines": (
        "item_id bigint, ticker string, provider string, published_at timestamp,"
        " headline string, fetched_at timestamp"
    ),
    "social_posts": (
        "post_id bigint, created_at timestamp, lang string, is_retweet boolean, body string,"
        " fetched_at timestamp"
    ),
    "wire_articles": (
        "article_id bigint, published_at timestamp, lang string, title string,"
        " symbols array<string>, fetched_at timestamp"
    ),
    "model_signals": (
        "signal_id bigint, ticker string, model_type string, trade_date date,"
        " probability double, scored_at timestamp"
    ),
    "run_requests": (
        "request_id bigint, ticker string, start_date date, end_date date, model_type string,"
        " backtest boolean, requested_at timestamp"
    ),
    "informal_lexicon": "token string, kind string, weight double",
    "emoji_names": "emoji string, description string",
    "forum_headlines": (
        "thread_id bigint, ticker string, published_at timestamp, headline string, fetched_at timestamp"
    ),
    "labelled_headlines": "label_id bigint, headline string, label string, labelled_at timestamp",
}

TICKER_KEY = ("ticker",)
BAR_KEY = ("ticker", "trade_date")
STORY_KEY = ("ticker", "published_at", "headline")
NEWS_DAY_KEY = ("ticker", "news_date")
MODEL_KEY = ("ticker", "model_type")
SIGNAL_KEY = ("ticker", "model_type", "trade_date")
RANGE_KEY = ("ticker", "start_date", "end_date")

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")

# Feature columns, in model input order.
FEATURES = (
    *BAR_VALUES,
    "sma_5",
    "sma_10",
    "ema_5",
    "ema_10",
    "rsi_14",
    "returns",
    "volatility_5",
    "volatility_10",
    "sentiment_avg",
    "returns_1",
    "returns_2",
    "sentiment_1",
    "sentiment_2",
)
SENTIMENT_FEATURES = ("sentiment_avg", "sentiment_1", "sentiment_2")

# News providers and model types in tie-break order, highest priority first.
PROVIDERS = ("yahoo", "newsapi", "finnhub", "benzinga", "twitter")
MODEL_TYPES = ("gbt", "gbt_leaf", "forest", "sequence")

# Default date range for jobs run without explicit dates.
DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2025, 8, 30)


def require_columns(
    df_or_columns: DataFrame | Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Fail fast with ``ValueError`` if a DataFrame or list of column names is missing a ``required`` column."""
    available = set(
        df_or_columns.columns if isinstance(df_or_columns, DataFrame) else df_or_columns
    )
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"Missing column in {dataset_name}: {', '.join(missing)}")

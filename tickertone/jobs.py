"""Job registry. Each job is called as ``job(spark, data_dir, ...)`` and returns a DataFrame."""

from tickertone.plans.backtests.logged import (
    backtest_risk_report,
    backtest_signals,
    best_model,
    equity_curve,
    portfolio_equity,
    select_then_backtest,
    signal_accuracy,
    threshold_sweep,
)
from tickertone.plans.backtests.replay import nightly_replay
from tickertone.plans.backtests.rules import (
    indicator_strategy_backtest,
    sentiment_strategy_backtest,
)
from tickertone.plans.exchange import load_text_files, text_file_exchange
from tickertone.plans.features.datasets import (
    chrono_split,
    sequence_windows,
    standardize,
    time_series_folds,
)
from tickertone.plans.features.table import (
    approx_feature_quantiles,
    download_features,
    drop_incomplete,
    feature_refresh,
    feature_table,
)
from tickertone.plans.forecasts.studies import (
    feature_importance,
    holdout_select,
    logistic_baseline,
    sentiment_ablation,
)
from tickertone.plans.news.archive import (
    approx_story_counts,
    news_coverage,
    news_date_range,
    news_dedup,
    news_store_merge,
    provider_comparison,
)
from tickertone.plans.news.feeds import (
    combined_news,
    news_benzinga,
    news_counts,
    news_finnhub,
    news_newsapi,
    news_twitter,
    news_union,
    news_yahoo,
    response_rejects,
)
from tickertone.plans.news.matching import (
    approx_top_cashtags,
    archive_news_feed,
    cashtag_match,
    news_ticker_match,
)
from tickertone.plans.prices.downloads import price_load, price_validate
from tickertone.plans.prices.history import (
    price_history_audit,
    price_reshape,
    price_scan,
    price_sheets,
    price_upsert,
)
from tickertone.plans.prices.indicators import (
    bollinger_bands,
    indicator_screen,
    technical_indicators,
)
from tickertone.plans.sentiment.classifier import train_headline_classifier
from tickertone.plans.sentiment.effects import (
    returns_by_sentiment_label,
    sentiment_as_of_close,
    sentiment_join,
    sentiment_return_correlation,
)
from tickertone.plans.sentiment.evaluation import scorer_evaluation
from tickertone.plans.sentiment.scores import (
    daily_sentiment,
    daily_sentiment_leaders,
    forum_sentiment,
    lexicon_coverage,
    sentiment_full_rules,
    sentiment_label,
    sentiment_score,
)
from tickertone.streaming.forecasts import stream_predict, stream_signal_accuracy
from tickertone.streaming.news import (
    stream_cashtag_windows,
    stream_daily_sentiment,
    stream_news_ingest,
)
from tickertone.streaming.prices import stream_indicators, stream_sentiment_join

__all__ = [
    "approx_feature_quantiles",
    "approx_story_counts",
    "approx_top_cashtags",
    "archive_news_feed",
    "backtest_risk_report",
    "backtest_signals",
    "best_model",
    "bollinger_bands",
    "cashtag_match",
    "chrono_split",
    "combined_news",
    "daily_sentiment",
    "daily_sentiment_leaders",
    "download_features",
    "drop_incomplete",
    "equity_curve",
    "feature_importance",
    "feature_refresh",
    "feature_table",
    "forum_sentiment",
    "holdout_select",
    "indicator_screen",
    "indicator_strategy_backtest",
    "lexicon_coverage",
    "load_text_files",
    "logistic_baseline",
    "news_benzinga",
    "news_counts",
    "news_coverage",
    "news_date_range",
    "news_dedup",
    "news_finnhub",
    "news_newsapi",
    "news_store_merge",
    "news_ticker_match",
    "news_twitter",
    "news_union",
    "news_yahoo",
    "nightly_replay",
    "portfolio_equity",
    "price_history_audit",
    "price_load",
    "price_reshape",
    "price_scan",
    "price_sheets",
    "price_upsert",
    "price_validate",
    "provider_comparison",
    "response_rejects",
    "returns_by_sentiment_label",
    "scorer_evaluation",
    "select_then_backtest",
    "sentiment_ablation",
    "sentiment_as_of_close",
    "sentiment_full_rules",
    "sentiment_join",
    "sentiment_label",
    "sentiment_return_correlation",
    "sentiment_score",
    "sentiment_strategy_backtest",
    "sequence_windows",
    "signal_accuracy",
    "standardize",
    "stream_cashtag_windows",
    "stream_daily_sentiment",
    "stream_indicators",
    "stream_news_ingest",
    "stream_predict",
    "stream_sentiment_join",
    "stream_signal_accuracy",
    "technical_indicators",
    "text_file_exchange",
    "threshold_sweep",
    "time_series_folds",
    "train_headline_classifier",
]

"""News sentiment, price indicators, direction models and backtests for many tickers on Spark."""

__version__ = "0.1.0"

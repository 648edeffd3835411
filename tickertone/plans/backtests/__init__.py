"""Jobs that backtest forecasts and rule-based trading strategies."""

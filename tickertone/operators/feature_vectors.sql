-- Each feature row's 19 features as one list, in model order.
-- uses: feature_table
SELECT ticker, trade_date, target,
       [open_price, high_price, low_price, close_price, adj_close, volume, sma_5, sma_10, ema_5,
        ema_10, rsi_14, returns, volatility_5, volatility_10, sentiment_avg, returns_1, returns_2,
        sentiment_1, sentiment_2] AS features
FROM feature_table

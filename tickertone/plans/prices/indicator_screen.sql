-- Each followed ticker's newest indicators and the last mood known by then.
-- uses: technical_indicators, bollinger_bands, daily_sentiment
WITH newest AS (
    SELECT *
    FROM technical_indicators JOIN bollinger_bands USING (ticker, trade_date, adj_close)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
)
SELECT watchlist.ticker, trade_date, adj_close, rsi_7, macd, lower_band, upper_band,
       news_date, sentiment_avg
FROM watchlist
LEFT JOIN newest ON newest.ticker = watchlist.ticker
LEFT JOIN daily_sentiment news ON news.ticker = watchlist.ticker AND news_date <= trade_date
QUALIFY row_number() OVER (PARTITION BY watchlist.ticker ORDER BY news_date DESC) = 1

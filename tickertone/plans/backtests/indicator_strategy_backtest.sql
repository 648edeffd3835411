-- What the MACD, RSI and Bollinger rules earn, and always holding.
-- uses: technical_indicators, bollinger_bands
WITH calls AS (
    SELECT ticker, trade_date, adj_close,
           unnest(['macd', 'rsi', 'bollinger', 'hold']) AS strategy,
           unnest([macd > adj_close / 1e6, rsi_7 < 30, lower_band - adj_close > adj_close / 1e6, true])
               AS signals
    FROM technical_indicators JOIN bollinger_bands USING (ticker, trade_date, adj_close)
), held AS (
    SELECT *, lag(signals) OVER run AS is_long, adj_close / lag(adj_close) OVER run AS growth
    FROM calls
    WINDOW run AS (PARTITION BY ticker, strategy ORDER BY trade_date)
)
SELECT ticker, strategy, count(*) AS n_bars, count(*) FILTER (is_long) AS n_long,
       product(CASE WHEN is_long THEN growth ELSE 1 END) - 1 AS cumulative_return
FROM held
GROUP BY ALL

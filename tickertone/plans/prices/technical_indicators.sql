-- Short averages, the 7-bar RSI and the MACD of every bar.
-- uses: price_series
WITH moves AS (
    SELECT *,
           sum(greatest(adj_close - previous_price, 0)) OVER week / 7 AS rise,
           sum(greatest(previous_price - adj_close, 0)) OVER week / 7 AS fall
    FROM price_series
    WINDOW week AS (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING)
)
SELECT ticker, trade_date, adj_close,
       CASE WHEN bar_no >= 3 THEN list_avg(prices_so_far[-3:]) END AS sma_3,
       CASE WHEN bar_no >= 5 THEN list_avg(prices_so_far[-5:]) END AS sma_5,
       list_reduce(prices_so_far, lambda ema, p: 2 / 4 * p + (1 - 2 / 4) * ema) AS ema_3,
       list_reduce(prices_so_far, lambda ema, p: 2 / 6 * p + (1 - 2 / 6) * ema) AS ema_5,
       CASE WHEN bar_no >= 8 THEN 100 - 100 / (1 + rise / (fall + 1e-6)) END AS rsi_7,
       list_reduce(prices_so_far, lambda ema, p: 2 / 13 * p + (1 - 2 / 13) * ema)
       - list_reduce(prices_so_far, lambda ema, p: 2 / 27 * p + (1 - 2 / 27) * ema) AS macd
FROM moves

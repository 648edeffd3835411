-- The feature rows before missing values become 0.
-- uses: price_series, daily_sentiment
WITH moves AS (
    SELECT bar.*,
           adj_close - previous_price AS change,
           adj_close / previous_price - 1 AS returns,
           coalesce(sentiment_avg, 0) AS sentiment_avg
    FROM price_series bar
    LEFT JOIN daily_sentiment news ON news.ticker = bar.ticker AND news_date = trade_date
)
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, adj_close, volume,
       CASE WHEN bar_no >= 5 THEN list_avg(prices_so_far[-5:]) END AS sma_5,
       CASE WHEN bar_no >= 10 THEN list_avg(prices_so_far[-10:]) END AS sma_10,
       list_reduce(prices_so_far, lambda ema, p: 2 / 6 * p + (1 - 2 / 6) * ema) AS ema_5,
       list_reduce(prices_so_far, lambda ema, p: 2 / 11 * p + (1 - 2 / 11) * ema) AS ema_10,
       CASE WHEN bar_no >= 15 THEN
           100 * sum(greatest(change, 0)) OVER (series ROWS 13 PRECEDING)
           / nullif(sum(abs(change)) OVER (series ROWS 13 PRECEDING), 0) END AS rsi_14,
       returns,
       CASE WHEN bar_no >= 6 THEN stddev_samp(returns) OVER (series ROWS 4 PRECEDING) END
           AS volatility_5,
       CASE WHEN bar_no >= 11 THEN stddev_samp(returns) OVER (series ROWS 9 PRECEDING) END
           AS volatility_10,
       sentiment_avg,
       lag(returns, 1) OVER series AS returns_1,
       lag(returns, 2) OVER series AS returns_2,
       lag(sentiment_avg, 1) OVER series AS sentiment_1,
       lag(sentiment_avg, 2) OVER series AS sentiment_2,
       CASE WHEN next_price > adj_close THEN 1 ELSE 0 END AS target
FROM moves
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)

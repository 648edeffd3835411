-- What holding for one bar after each day of good news earns.
-- uses: sentiment_join
WITH held AS (
    SELECT *, lag(sentiment_avg) OVER series > 1e-9 AS is_long,
           adj_close / lag(adj_close) OVER series AS growth
    FROM sentiment_join
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, count(*) AS n_bars, count(*) FILTER (is_long) AS n_long,
       product(CASE WHEN is_long THEN growth ELSE 1 END) - 1 AS cumulative_return,
       arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) - 1 AS hold_return
FROM held
GROUP BY ticker

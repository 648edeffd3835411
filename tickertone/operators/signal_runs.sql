-- All bars from each ticker and model type's first forecast to its last.
-- uses: price_series, graded_signals
WITH spans AS (
    SELECT ticker, model_type, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM graded_signals
    GROUP BY ALL
)
SELECT ticker, model_type, trade_date,
       coalesce(adj_close / previous_price - 1, 0) AS returns,
       lag(probability) OVER (PARTITION BY ticker, model_type ORDER BY trade_date) AS last_call
FROM spans
JOIN price_series USING (ticker)
LEFT JOIN graded_signals USING (ticker, model_type, trade_date)
WHERE trade_date BETWEEN first_day AND last_day

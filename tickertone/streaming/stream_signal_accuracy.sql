-- The stored daily hit rates once all forecasts have arrived.
-- uses: graded_signals
SELECT model_type, trade_date,
       count(*) FILTER (next_growth IS NULL) AS n_pending,
       count(next_growth) AS n_scored,
       count(next_growth) FILTER (prediction = target) AS n_correct,
       n_correct / nullif(n_scored, 0) AS accuracy
FROM graded_signals
GROUP BY model_type, trade_date

-- The newest valid forecast of each ticker, model type and bar, with what followed.
-- uses: price_series
SELECT ticker, model_type, trade_date, probability,
       CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN next_price > adj_close THEN 1 ELSE 0 END AS target,
       next_price / adj_close AS next_growth
FROM model_signals JOIN price_series USING (ticker, trade_date)
WHERE probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY ticker, model_type, trade_date ORDER BY scored_at DESC, signal_id DESC) = 1

-- The refreshed table: all feature rows, marking those that the first build lacked.
-- uses: feature_table
SELECT *,
       NOT EXISTS (
           SELECT 1 FROM price_bars early
           WHERE early.ticker = feature_table.ticker AND early.trade_date = feature_table.trade_date
             AND isfinite(early.adj_close) AND early.adj_close > 0
             AND early.fetched_at < TIMESTAMPTZ '2025-09-01 00:00:00+00') AS is_new
FROM feature_table

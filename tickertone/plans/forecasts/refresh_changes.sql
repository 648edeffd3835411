-- The columns of model_refresh that no model has a part in: what has changed since 1 October 2025.
-- uses: current_bars, scored_stories
WITH first_bars AS (
    SELECT ticker, trade_date, [open_price, high_price, low_price, close_price, adj_close] AS first_prices,
           volume AS first_volume
    FROM price_bars
    WHERE isfinite(adj_close) AND adj_close > 0 AND fetched_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
), new_stories AS (
    SELECT ticker, news_date AS trade_date, count(*) AS n_stories
    FROM scored_stories
    WHERE first_fetched_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
    GROUP BY ALL
), compared AS (
    SELECT ticker, n_stories, first_prices IS NULL AS is_new,
           [coalesce(p, 0) FOR p IN [open_price, high_price, low_price, close_price, adj_close]]
               <> [CASE WHEN isfinite(p) THEN p ELSE 0 END FOR p IN first_prices]
           OR coalesce(volume, 0) <> coalesce(first_volume, 0) AS differs
    FROM watchlist JOIN current_bars USING (ticker)
    LEFT JOIN first_bars USING (ticker, trade_date)
    LEFT JOIN new_stories USING (ticker, trade_date)
), counted AS (
    SELECT ticker, count(*) AS n_bars, count(*) FILTER (is_new) AS n_new_bars,
           count(*) FILTER (differs AND NOT is_new) AS n_restated_bars,
           coalesce(sum(n_stories), 0)::BIGINT AS n_new_stories
    FROM compared
    GROUP BY ticker
)
SELECT ticker,
       CASE WHEN n_new_bars = n_bars THEN 'new'
            WHEN n_new_bars + n_restated_bars + n_new_stories = 0 THEN 'current' ELSE 'stale' END AS status,
       * EXCLUDE (ticker)
FROM counted

-- The newest download of each ticker and day that has a finite, positive adjusted close.
SELECT ticker, trade_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       adj_close, volume, bar_id, fetched_at
FROM price_bars
WHERE isfinite(adj_close) AND adj_close > 0
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1

-- The current bars, numbered, with the prices before and after each.
-- uses: current_bars
SELECT *,
       row_number() OVER series AS bar_no,
       lag(adj_close) OVER series AS previous_price,
       lead(adj_close) OVER series AS next_price,
       list(adj_close) OVER (series ROWS UNBOUNDED PRECEDING) AS prices_so_far
FROM current_bars
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)

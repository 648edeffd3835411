-- One bar per usable download, line in the default date range, and ticker with an adjusted close.
-- uses: download_lines
WITH priced AS (
    SELECT DISTINCT file_id, line_no, trade_date, names, cells, name[11:] AS ticker
    FROM (SELECT *, unnest(names) AS name FROM download_lines)
    WHERE status = 'ok' AND starts_with(name, 'Adj Close_') AND name <> 'Adj Close_'
      AND trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-08-29'
), parsed AS (
    SELECT *,
           list_transform(
               list_transform(['Open_', 'High_', 'Low_', 'Close_', 'Adj Close_'], lambda field:
                   TRY_CAST(cells[list_position(names, field || ticker)] AS DOUBLE)),
               lambda price: CASE WHEN isfinite(price) THEN price END) AS prices,
           TRY_CAST(cells[list_position(names, 'Volume_' || ticker)] AS DECIMAL(38, 18)) AS traded
    FROM priced
)
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, ticker, trade_date,
       prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price,
       CASE WHEN list_contains(names, 'Close_' || ticker) THEN prices[4] ELSE prices[5] END
           AS close_price,
       prices[5] AS adj_close,
       TRY_CAST(trunc(traded) AS BIGINT) AS volume
FROM parsed

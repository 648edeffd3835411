-- The bars that each run request covers.
-- uses: request_arguments, current_bars
SELECT request_id, ticker, trade_date,
       open_price, high_price, low_price, close_price, adj_close, volume
FROM request_arguments JOIN current_bars USING (ticker)
WHERE trade_date >= start_date AND trade_date < end_date

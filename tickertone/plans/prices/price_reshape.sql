-- The followed tickers' bars as one row of named cells per date and field.
-- uses: current_bars
SELECT trade_date, field,
       list({'name': field || '_' || ticker, 'amount': amount} ORDER BY ticker) AS cells
FROM (
    SELECT trade_date, ticker,
           unnest(['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']) AS field,
           unnest([open_price, high_price, low_price, close_price, adj_close, volume]) AS amount
    FROM current_bars JOIN watchlist USING (ticker)
)
GROUP BY trade_date, field

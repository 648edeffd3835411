-- Each followed ticker with its ASCII letters in upper case.
SELECT ticker,
       translate(ticker, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol
FROM watchlist

-- Each ticker's refused rows, restated days and missing trading days.
WITH downloads AS (
    SELECT DISTINCT bar_id, ticker, trade_date,
           CASE WHEN isfinite(adj_close) AND adj_close > 0 THEN adj_close END AS price
    FROM price_bars
), days AS (
    SELECT ticker, trade_date, count(DISTINCT price) AS n_prices
    FROM downloads
    WHERE price IS NOT NULL
    GROUP BY ALL
), tickers AS (
    SELECT ticker, count(*) AS n_rows, count(*) FILTER (price IS NULL) AS n_refused,
           count(DISTINCT trade_date) FILTER (price IS NOT NULL) AS n_bars,
           min(trade_date) FILTER (price IS NOT NULL) AS first_date,
           max(trade_date) FILTER (price IS NOT NULL) AS last_date
    FROM downloads
    GROUP BY ticker
)
SELECT *,
       (SELECT count(*) FROM days WHERE days.ticker = tickers.ticker AND n_prices > 1) AS n_restated,
       (SELECT count(DISTINCT trade_date) FROM days WHERE trade_date BETWEEN first_date AND last_date)
           - n_bars AS n_missing
FROM tickers

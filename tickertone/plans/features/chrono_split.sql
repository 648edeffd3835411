-- The 80/20 split of the bars within each ticker and over the shared calendar.
-- uses: price_series
SELECT ticker, trade_date,
       CASE WHEN bar_no <= 4 * count(*) OVER (PARTITION BY ticker) // 5
            THEN 'train' ELSE 'test' END AS ticker_split,
       CASE WHEN dense_rank() OVER (ORDER BY trade_date)
                 <= 4 * count(DISTINCT trade_date) OVER () // 5
            THEN 'train' ELSE 'test' END AS date_split
FROM price_series

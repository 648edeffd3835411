-- The bars' roles in five expanding folds.
-- uses: current_bars
WITH numbered AS (
    SELECT ticker, trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no,
           count(DISTINCT trade_date) OVER () AS n_days
    FROM current_bars
)
SELECT fold, ticker, trade_date,
       CASE WHEN day_no <= n_days - (5 - fold) * test_days THEN 'train' ELSE 'test' END AS role
FROM (SELECT *, n_days // 6 AS test_days, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered)
WHERE test_days > 0 AND day_no <= n_days - (4 - fold) * test_days

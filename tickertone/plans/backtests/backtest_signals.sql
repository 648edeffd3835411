-- How each run ends.
-- uses: equity_curve
SELECT ticker, model_type, count(*) AS n_bars, count(*) FILTER (position = 1) AS n_long,
       product(1 + strategy_return) - 1 AS cumulative_return
FROM equity_curve
GROUP BY ALL

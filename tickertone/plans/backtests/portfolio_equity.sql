-- Each model type's equally weighted portfolio, day by day.
-- uses: equity_curve
WITH days AS (
    SELECT model_type, trade_date, count(*) AS n_tickers, count(*) FILTER (position = 1) AS n_long,
           avg(strategy_return) AS portfolio_return, avg(returns) AS market_return
    FROM equity_curve
    GROUP BY ALL
)
SELECT *, product(1 + portfolio_return) OVER curve AS equity,
       product(1 + market_return) OVER curve AS market_equity
FROM days
WINDOW curve AS (PARTITION BY model_type ORDER BY trade_date)

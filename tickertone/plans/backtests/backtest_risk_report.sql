-- Each run's return, buy-and-hold return, drawdown, volatility and trades.
-- uses: equity_curve, current_bars
WITH marked AS (
    SELECT *, max(equity) OVER run AS peak, lag(position) OVER run AS position_before
    FROM equity_curve JOIN current_bars USING (ticker, trade_date)
    WINDOW run AS (PARTITION BY ticker, model_type ORDER BY trade_date)
)
SELECT ticker, model_type,
       arg_max(equity, trade_date) - 1 AS cumulative_return,
       arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) - 1 AS hold_return,
       max(1 - equity / peak) AS max_drawdown,
       stddev_samp(strategy_return) AS volatility,
       count(*) FILTER (position = 1 AND position_before = 0) AS n_trades
FROM marked
GROUP BY ALL

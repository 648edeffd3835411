-- Each run bar by bar.
-- uses: signal_runs
SELECT ticker, model_type, trade_date, returns, position,
       position * returns AS strategy_return,
       product(1 + position * returns) OVER (PARTITION BY ticker, model_type ORDER BY trade_date)
           AS equity
FROM (SELECT *, CASE WHEN last_call > 0.5 THEN 1 ELSE 0 END AS position FROM signal_runs)

-- The run requests with the arguments that they left out filled in.
SELECT request_id, ticker,
       coalesce(start_date, DATE '2025-01-01') AS start_date,
       coalesce(end_date, DATE '2025-08-30') AS end_date,
       coalesce(model_type, 'auto') AS model_type,
       coalesce(backtest, false) AS backtest
FROM run_requests

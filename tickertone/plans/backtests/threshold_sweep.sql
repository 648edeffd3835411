-- All runs' results at nine thresholds, summed up per model type.
-- uses: signal_runs
WITH runs AS (
    SELECT ticker, model_type, threshold_pct,
           count(*) FILTER (last_call > threshold_pct / 100) AS n_long,
           product(CASE WHEN last_call > threshold_pct / 100 THEN 1 + returns ELSE 1 END) - 1 AS earned
    FROM (SELECT *, unnest([30, 35, 40, 45, 50, 55, 60, 65, 70]) AS threshold_pct FROM signal_runs)
    GROUP BY ALL
)
SELECT model_type, threshold_pct, count(*) AS n_runs, CAST(sum(n_long) AS BIGINT) AS n_long,
       avg(earned) AS mean_return, min(earned) AS worst_return, max(earned) AS best_return
FROM runs
GROUP BY ALL

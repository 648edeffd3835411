-- The right and wrong calls of each ticker and model type.
-- uses: graded_signals
SELECT ticker, model_type, count(*) AS n_scored,
       count(*) FILTER (prediction = 1 AND target = 1) AS true_up,
       count(*) FILTER (prediction = 1 AND target = 0) AS false_up,
       count(*) FILTER (prediction = 0 AND target = 0) AS true_down,
       count(*) FILTER (prediction = 0 AND target = 1) AS false_down,
       (true_up + true_down) / n_scored AS accuracy
FROM graded_signals
GROUP BY ticker, model_type

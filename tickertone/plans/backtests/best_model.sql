-- Each ticker's most accurate model type.
-- uses: signal_accuracy
SELECT ticker, model_type, n_scored, accuracy, count(*) OVER (PARTITION BY ticker) AS n_candidates
FROM signal_accuracy
QUALIFY row_number() OVER (
    PARTITION BY ticker
    ORDER BY accuracy DESC,
             list_position(['gbt', 'gbt_leaf', 'forest', 'sequence'], model_type) NULLS LAST,
             model_type) = 1

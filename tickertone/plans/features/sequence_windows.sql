-- Each bar's target with the ten feature rows before it.
-- uses: feature_vectors
SELECT ticker, trade_date,
       list(features) OVER (
           PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
       ) AS history,
       target
FROM feature_vectors
QUALIFY len(history) = 10

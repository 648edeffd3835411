-- Each feature row, standardized within its ticker.
-- uses: feature_vectors
WITH cells AS (
    SELECT *, avg(value) OVER feature AS mean, stddev_pop(value) OVER feature AS deviation
    FROM (SELECT ticker, trade_date, target,
                 unnest(features) AS value, generate_subscripts(features, 1) AS place
          FROM feature_vectors)
    WINDOW feature AS (PARTITION BY ticker, place)
)
SELECT ticker, trade_date,
       list(CASE WHEN deviation <= 1e-12 * greatest(1, abs(mean)) THEN 0
                 ELSE (value - mean) / deviation END ORDER BY place) AS scaled,
       target
FROM cells
GROUP BY ticker, trade_date, target

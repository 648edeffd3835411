-- Each ticker's model type, chosen on the earlier forecasts and traded on the later ones.
-- uses: graded_signals
WITH cuts AS (
    SELECT ticker, days[4 * len(days) // 5 + 1] AS test_from
    FROM (SELECT ticker, list(DISTINCT trade_date ORDER BY trade_date) AS days
          FROM graded_signals GROUP BY ticker)
    WHERE len(days) >= 2
), chosen AS (
    SELECT ticker, test_from, model_type,
           count(*) FILTER (prediction = target) / count(*) AS choice_accuracy
    FROM graded_signals JOIN cuts USING (ticker)
    WHERE trade_date < test_from
    GROUP BY ticker, test_from, model_type
    QUALIFY row_number() OVER (
        PARTITION BY ticker
        ORDER BY choice_accuracy DESC,
                 list_position(['gbt', 'gbt_leaf', 'forest', 'sequence'], model_type) NULLS LAST,
                 model_type) = 1
)
SELECT chosen.*, count(next_growth) AS n_long,
       coalesce(product(next_growth), 1) - 1 AS cumulative_return
FROM chosen
LEFT JOIN graded_signals later
       ON later.ticker = chosen.ticker AND later.model_type = chosen.model_type
      AND trade_date >= test_from AND prediction = 1
GROUP BY ALL

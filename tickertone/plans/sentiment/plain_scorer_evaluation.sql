-- The rows of scorer_evaluation for the plain rules.
-- uses: agreed_labels as texts, text_scores
WITH calls AS (
    SELECT label AS truth,
           CASE WHEN sentiment >= 0.05 THEN 'positive' WHEN sentiment <= -0.05 THEN 'negative'
                ELSE 'neutral' END AS prediction
    FROM texts JOIN text_scores USING (text)
)
SELECT 'plain' AS scorer, label,
       count(*) FILTER (truth = label) AS n_texts,
       count(*) FILTER (truth = label AND prediction = 'negative') AS n_negative,
       count(*) FILTER (truth = label AND prediction = 'neutral') AS n_neutral,
       count(*) FILTER (truth = label AND prediction = 'positive') AS n_positive,
       avg((prediction = truth)::INT) FILTER (truth = label) AS label_recall,
       avg((prediction = truth)::INT) FILTER (prediction = label) AS label_precision,
       avg((prediction = truth)::INT) AS accuracy
FROM (VALUES ('negative'), ('neutral'), ('positive')) moods (label) LEFT JOIN calls ON true
GROUP BY label

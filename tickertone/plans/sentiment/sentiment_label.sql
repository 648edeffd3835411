-- The score and label of each collected headline; null for a missing one.
-- uses: headline_texts as texts, text_scores
SELECT DISTINCT item_id, ticker, sentiment,
       CASE WHEN sentiment >= 0.05 THEN 'positive' WHEN sentiment <= -0.05 THEN 'negative'
            WHEN sentiment IS NOT NULL THEN 'neutral' END AS label
FROM headlines LEFT JOIN text_scores ON text = headline

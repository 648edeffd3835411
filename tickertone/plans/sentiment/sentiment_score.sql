-- The score of each collected headline; 0 for a missing one.
-- uses: sentiment_label
SELECT item_id, coalesce(sentiment, 0) AS sentiment FROM sentiment_label

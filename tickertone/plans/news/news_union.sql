-- All that the five feeds deliver, scored.
-- uses: delivered_items, feed_texts as texts, text_scores
SELECT delivered_items.*, coalesce(sentiment, 0) AS sentiment
FROM delivered_items LEFT JOIN text_scores ON text = headline

-- The responses and items that give no story.
-- uses: feed_responses, feed_items
SELECT response_id, -1 AS pos, ticker, provider, fault AS reason
FROM feed_responses
WHERE fault IS NOT NULL
UNION ALL
SELECT response_id, pos, ticker, provider, reason
FROM feed_items
WHERE reason IS NOT NULL

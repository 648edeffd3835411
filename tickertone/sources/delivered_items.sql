-- What the feeds deliver: their stories, and for twitter also posts without a time or a text.
-- uses: feed_items
SELECT * EXCLUDE (reason)
FROM feed_items
WHERE reason IS NULL OR (provider = 'twitter' AND reason IN ('no_headline', 'bad_time'))

-- What the twitter feed delivers.
-- uses: delivered_items
SELECT * EXCLUDE (provider) FROM delivered_items WHERE provider = 'twitter'

-- What the newsapi feed delivers.
-- uses: delivered_items
SELECT * EXCLUDE (provider) FROM delivered_items WHERE provider = 'newsapi'

-- What the finnhub feed delivers.
-- uses: delivered_items
SELECT * EXCLUDE (provider) FROM delivered_items WHERE provider = 'finnhub'

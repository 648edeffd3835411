-- What the yahoo feed delivers.
-- uses: delivered_items
SELECT * EXCLUDE (provider) FROM delivered_items WHERE provider = 'yahoo'

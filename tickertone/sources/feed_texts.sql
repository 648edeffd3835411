-- The distinct texts that the feeds deliver.
-- uses: delivered_items
SELECT DISTINCT headline AS text FROM delivered_items WHERE headline IS NOT NULL

-- What comes back from the text files: every current bar and scored story, once for each format.
-- uses: price_upsert, news_store_merge
WITH exchanged AS (
    SELECT 'bar' AS source, bar_id AS source_id, * EXCLUDE (bar_id, fetched_at) FROM price_upsert
    UNION ALL BY NAME
    SELECT 'story' AS source, item_id AS source_id, ticker, published_at, provider, headline, sentiment
    FROM news_store_merge
)
SELECT unnest(['csv', 'json']) AS file_format, * FROM exchanged

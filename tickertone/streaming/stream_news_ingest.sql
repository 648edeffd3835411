-- The stored feed once all responses have arrived.
-- uses: combined_news
SELECT ticker, published_at, headline, sentiment FROM combined_news

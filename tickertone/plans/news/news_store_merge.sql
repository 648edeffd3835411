-- The stored table after all batches: the distinct stories, scored.
-- uses: news_dedup, scored_stories
SELECT news_dedup.*, sentiment FROM news_dedup JOIN scored_stories USING (ticker, published_at, headline)

-- The dated, non-empty articles and posts that match each followed ticker.
-- uses: news_ticker_match, cashtag_match
SELECT *
FROM (
    SELECT ticker, article.published_at, title AS headline, 'wire' AS source, article_id AS source_id
    FROM news_ticker_match JOIN wire_articles article USING (article_id)
    UNION
    SELECT ticker, post.created_at, body, 'social', post_id
    FROM cashtag_match JOIN social_posts post USING (post_id)
)
WHERE published_at IS NOT NULL AND headline <> ''

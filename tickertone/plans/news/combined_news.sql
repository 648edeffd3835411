-- The first copy of each story in the five feeds.
-- uses: news_union
SELECT ticker, published_at, headline, provider, response_id, pos, sentiment
FROM news_union
WHERE published_at IS NOT NULL AND headline IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, published_at, headline
    ORDER BY list_position(['yahoo', 'newsapi', 'finnhub', 'benzinga', 'twitter'], provider),
             response_id, pos) = 1

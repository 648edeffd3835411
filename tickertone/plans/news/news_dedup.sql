-- Each distinct story with its first copy and its number of copies.
-- uses: story_copies
SELECT ticker, published_at, headline, item_id, provider, count(DISTINCT item_id) OVER story AS n_copies
FROM story_copies
WINDOW story AS (PARTITION BY ticker, published_at, headline)
QUALIFY row_number() OVER (
    story
    ORDER BY list_position(['yahoo', 'newsapi', 'finnhub', 'benzinga', 'twitter'], provider) NULLS LAST,
             item_id) = 1

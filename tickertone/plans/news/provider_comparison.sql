-- Each provider's stories, exclusives, firsts, tickers and mood.
-- uses: story_copies, scored_stories
WITH carried AS (
    SELECT ticker, published_at, headline, provider, min(fetched_at) AS fetched_at,
           count(*) OVER (PARTITION BY ticker, published_at, headline) AS n_carriers
    FROM story_copies
    GROUP BY ticker, published_at, headline, provider
)
SELECT provider, count(*) AS n_stories,
       count(*) FILTER (n_carriers = 1) AS n_exclusive,
       count(*) FILTER (n_carriers > 1 AND fetched_at = first_fetched_at) AS n_first,
       count(DISTINCT ticker) AS n_tickers, avg(sentiment) AS sentiment_avg
FROM carried JOIN scored_stories USING (ticker, published_at, headline)
GROUP BY provider

-- Each distinct story with its score and the time at which it was first collected.
-- uses: story_copies, headline_texts as texts, text_scores
SELECT ticker, published_at, headline, news_date, sentiment, min(fetched_at) AS first_fetched_at
FROM story_copies JOIN text_scores ON text = headline
GROUP BY ALL

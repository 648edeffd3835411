-- The stored daily moods once all headlines have arrived.
-- uses: daily_sentiment
SELECT ticker, news_date, n_stories, sentiment_avg FROM daily_sentiment

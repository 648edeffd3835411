-- Each day's ten followed tickers with the best news and the ten with the worst.
-- uses: daily_sentiment
WITH sides AS (
    SELECT *, round(sentiment_avg * n_stories * 10000) / n_stories AS exact_mean,
           unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction
    FROM daily_sentiment JOIN watchlist USING (ticker)
    WHERE n_stories >= 3
)
SELECT news_date, side,
       CAST(row_number() OVER (
           PARTITION BY news_date, side ORDER BY direction * exact_mean, n_stories DESC, ticker
       ) AS INTEGER) AS place,
       ticker, n_stories, sentiment_avg
FROM sides
QUALIFY place <= 10

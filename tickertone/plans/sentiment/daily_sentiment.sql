-- The mood of each ticker's stories per UTC day.
-- uses: scored_stories
SELECT ticker, news_date, count(*) AS n_stories, avg(sentiment) AS sentiment_avg,
       count(*) FILTER (sentiment >= 0.05) AS n_positive,
       count(*) FILTER (sentiment <= -0.05) AS n_negative
FROM scored_stories
GROUP BY ALL

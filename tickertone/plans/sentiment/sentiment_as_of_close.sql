-- Every bar with the stories that became known since the close before.
-- uses: current_bars, scored_stories
WITH sessions AS (
    SELECT ticker, trade_date,
           trade_date + INTERVAL 21 HOURS AS closes_at,
           coalesce(
               lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date)
                   + INTERVAL 21 HOURS + INTERVAL 1 MICROSECOND,
               CAST(trade_date AS TIMESTAMP)) AS opens_at
    FROM current_bars
)
SELECT sessions.ticker, trade_date,
       count(sentiment) AS n_stories, coalesce(avg(sentiment), 0) AS sentiment_avg
FROM sessions
LEFT JOIN (
    SELECT ticker, sentiment, greatest(published_at, first_fetched_at) AT TIME ZONE 'UTC' AS known_at
    FROM scored_stories
) story ON story.ticker = sessions.ticker AND known_at BETWEEN opens_at AND closes_at
GROUP BY ALL

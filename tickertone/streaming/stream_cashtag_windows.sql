-- The stored 24-hour windows once all posts have arrived.
-- uses: cashtag_mentions, watched_symbols, post_texts as texts, text_scores
WITH posts AS (
    SELECT DISTINCT post_id, ticker, sentiment, floor(epoch(created_at) / 21600) AS quarter_day
    FROM cashtag_mentions JOIN watched_symbols USING (symbol) JOIN text_scores ON text = body
    WHERE created_at IS NOT NULL
)
SELECT ticker, to_timestamp((quarter_day - back) * 21600) AS window_start,
       count(*) AS n_posts, avg(sentiment) AS sentiment_avg
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM posts)
GROUP BY ALL

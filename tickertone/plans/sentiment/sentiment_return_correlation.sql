-- The correlation of each ticker's daily mood with its returns up to two bars away.
-- uses: price_series, daily_sentiment
WITH pairs AS (
    SELECT bar.ticker, bars_ahead, sentiment_avg AS mood,
           other.adj_close / other.previous_price - 1 AS move,
           mood IS NOT NULL AND move IS NOT NULL AS paired
    FROM (SELECT ticker, trade_date, bar_no, unnest([-2, -1, 0, 1, 2]) AS bars_ahead
          FROM price_series) bar
    LEFT JOIN daily_sentiment news ON news.ticker = bar.ticker AND news_date = bar.trade_date
    LEFT JOIN price_series other
           ON other.ticker = bar.ticker AND other.bar_no = bar.bar_no + bars_ahead
)
SELECT ticker, bars_ahead, count(*) FILTER (paired) AS n_pairs,
       CASE WHEN n_pairs >= 3
             AND max(mood) FILTER (paired) - min(mood) FILTER (paired) >= 1e-9
             AND max(move) FILTER (paired) - min(move) FILTER (paired) >= 1e-9
            THEN corr(mood, move) END AS correlation
FROM pairs
GROUP BY ticker, bars_ahead

-- The returns 1, 5 and 10 bars after days of each mood.
-- uses: price_series, daily_sentiment
SELECT CASE WHEN sentiment_avg IS NULL THEN 'no_news'
            WHEN sentiment_avg >= 0.05 - 1e-12 THEN 'positive'
            WHEN sentiment_avg <= -0.05 + 1e-12 THEN 'negative' ELSE 'neutral' END AS label,
       horizon, count(*) AS n_bars,
       avg(later.adj_close / bar.adj_close - 1) AS mean_return,
       count(*) FILTER (later.adj_close > bar.adj_close) / count(*) AS up_share
FROM (SELECT ticker, trade_date, bar_no, adj_close, unnest([1, 5, 10]) AS horizon
      FROM price_series) bar
JOIN price_series later ON later.ticker = bar.ticker AND later.bar_no = bar.bar_no + horizon
LEFT JOIN daily_sentiment news ON news.ticker = bar.ticker AND news_date = bar.trade_date
GROUP BY ALL

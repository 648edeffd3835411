-- Every bar with the stories of its own day.
-- uses: current_bars, daily_sentiment
SELECT bar.ticker, trade_date, adj_close,
       coalesce(n_stories, 0) AS n_stories, coalesce(sentiment_avg, 0) AS sentiment_avg
FROM current_bars bar
LEFT JOIN daily_sentiment news ON news.ticker = bar.ticker AND news_date = trade_date

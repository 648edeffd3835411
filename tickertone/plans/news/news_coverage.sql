-- Per ticker, the bars that meet a story and the stories that meet no bar.
-- uses: current_bars, story_copies
SELECT coalesce(bar.ticker, story.ticker) AS ticker,
       count(DISTINCT trade_date) AS n_bars,
       count(headline) AS n_stories,
       count(DISTINCT trade_date) FILTER (headline IS NOT NULL) AS n_bars_with_news,
       count(*) FILTER (trade_date IS NULL) AS n_lost,
       count(*) FILTER (trade_date IS NULL AND isodow(news_date) >= 6) AS n_lost_weekend
FROM current_bars bar
FULL JOIN (SELECT DISTINCT ticker, published_at, headline, news_date FROM story_copies) story
       ON story.ticker = bar.ticker AND news_date = trade_date
GROUP BY 1

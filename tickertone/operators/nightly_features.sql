-- The features that each bar from 1 July 2025 on had at the end of its own day, from the rows fetched by then.
-- uses: scored_stories
WITH downloads AS (
    SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetched_on
    FROM price_bars
    WHERE isfinite(adj_close) AND adj_close > 0
), nights AS (
    SELECT DISTINCT ticker, trade_date AS night
    FROM downloads
    WHERE trade_date >= DATE '2025-07-01' AND fetched_on <= trade_date
), bars AS (
    SELECT * FROM nights JOIN downloads USING (ticker)
    WHERE fetched_on <= night AND trade_date <= night
    QUALIFY row_number() OVER (PARTITION BY ticker, night, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
), moods AS (
    SELECT ticker, night, news_date AS trade_date, avg(sentiment) AS mood
    FROM nights JOIN scored_stories USING (ticker)
    WHERE CAST(first_fetched_at AT TIME ZONE 'UTC' AS DATE) <= night
    GROUP BY ALL
), series AS (
    SELECT ticker, night, count(*) AS n,
           arg_max([open_price, high_price, low_price, close_price, adj_close, volume], trade_date) AS own,
           list(adj_close ORDER BY trade_date) AS prices,
           list(mood ORDER BY trade_date) AS moods
    FROM bars LEFT JOIN moods USING (ticker, night, trade_date)
    GROUP BY ALL
), moves AS (
    SELECT *,
           [prices[i + 1] - prices[i] FOR i IN range(1, n)] AS changes,
           [prices[i + 1] / prices[i] - 1 FOR i IN range(1, n)] AS returns
    FROM series
)
SELECT ticker, night AS trade_date,
       list_transform(own || [
           CASE WHEN n >= 5 THEN list_avg(prices[-5:]) END,
           CASE WHEN n >= 10 THEN list_avg(prices[-10:]) END,
           list_reduce(prices, lambda ema, p: 2 / 6 * p + (1 - 2 / 6) * ema),
           list_reduce(prices, lambda ema, p: 2 / 11 * p + (1 - 2 / 11) * ema),
           CASE WHEN n >= 15 THEN
               100 * list_sum([greatest(c, 0) FOR c IN changes[-14:]]) / list_sum([abs(c) FOR c IN changes[-14:]]) END,
           returns[-1],
           CASE WHEN n >= 6 THEN list_stddev_samp(returns[-5:]) END,
           CASE WHEN n >= 11 THEN list_stddev_samp(returns[-10:]) END,
           moods[-1], returns[-2], returns[-3], moods[-2], moods[-3]
       ], lambda x: CASE WHEN isfinite(x) THEN x ELSE 0 END) AS features
FROM moves

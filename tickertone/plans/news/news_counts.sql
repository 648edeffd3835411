-- Responses and articles per followed ticker and provider, and over all five.
-- uses: feed_responses, delivered_items
SELECT ticker, provider,
       (SELECT count(*) FROM feed_responses response
        WHERE response.ticker = cell.ticker AND cell.provider IN (response.provider, 'all')
          AND fault IS DISTINCT FROM 'unknown_provider') AS n_responses,
       (SELECT count(*) FROM delivered_items item
        WHERE item.ticker = cell.ticker AND cell.provider IN (item.provider, 'all')) AS n_articles
FROM (
    SELECT ticker, unnest(['yahoo', 'newsapi', 'finnhub', 'benzinga', 'twitter', 'all']) AS provider
    FROM watchlist
) cell

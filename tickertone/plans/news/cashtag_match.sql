-- The posts that tag each followed ticker.
-- uses: cashtag_mentions, watched_symbols
SELECT post_id, ticker, created_at, CAST(count(*) AS INTEGER) AS n_mentions
FROM cashtag_mentions JOIN watched_symbols USING (symbol)
GROUP BY ALL

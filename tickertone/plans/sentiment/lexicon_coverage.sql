-- How often, in how many items and for how many tickers each token occurs.
-- uses: headline_texts as texts, text_words
SELECT token, kind, count(item_id) AS n_uses, count(DISTINCT item_id) AS n_items,
       count(DISTINCT ticker) AS n_tickers
FROM (SELECT DISTINCT item_id, ticker, headline FROM headlines)
JOIN text_words ON text = headline
FULL JOIN lexicon USING (token)
GROUP BY token, kind

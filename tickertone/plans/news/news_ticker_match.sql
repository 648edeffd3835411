-- The articles that are tagged with each followed ticker or name it.
-- uses: watched_symbols
WITH clues AS (
    SELECT article_id, published_at, trim(unnest(symbols), ' ') AS name, true AS is_tag
    FROM wire_articles
    UNION ALL
    SELECT article_id, published_at,
           trim(unnest(regexp_extract_all(title, '[A-Za-z0-9.]+')), '.'), false
    FROM wire_articles
    WHERE lower(lang) = 'en'
)
SELECT article_id, ticker, published_at,
       bool_or(is_tag) AS by_symbol, bool_or(NOT is_tag) AS by_keyword
FROM clues
JOIN watched_symbols
  ON symbol = translate(name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL

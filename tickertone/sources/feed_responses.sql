-- Each response once, with its array of items or the reason why it has none.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM (SELECT DISTINCT * FROM news_responses)
)
SELECT response_id, ticker, provider,
       CASE WHEN provider IN ('yahoo', 'finnhub') THEN json_extract(document, '$')
            WHEN provider IN ('newsapi', 'benzinga') THEN json_extract(document, '$.articles')
            WHEN provider = 'twitter' THEN json_extract(document, '$.data') END AS items,
       CASE WHEN provider NOT IN ('yahoo', 'newsapi', 'finnhub', 'benzinga', 'twitter')
                THEN 'unknown_provider'
            WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS fault
FROM parsed

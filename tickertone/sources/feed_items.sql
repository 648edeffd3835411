-- Every element of every response, with the first reason, if any, why it is no story.
-- uses: feed_responses
WITH elements AS (
    SELECT response_id, ticker, provider,
           unnest(elements) AS item, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos
    FROM (SELECT *, json_extract(items, '$[*]') AS elements FROM feed_responses WHERE fault IS NULL)
), fields AS (
    SELECT *,
           json_extract(item, CASE provider
               WHEN 'yahoo' THEN '$.providerPublishTime' WHEN 'newsapi' THEN '$.publishedAt'
               WHEN 'finnhub' THEN '$.datetime' WHEN 'benzinga' THEN '$.created'
               ELSE '$.created_at' END) AS stamp,
           json_extract(item, CASE provider
               WHEN 'finnhub' THEN '$.headline' WHEN 'twitter' THEN '$.text'
               ELSE '$.title' END) AS wording
    FROM elements
), dated AS (
    SELECT *,
           CASE WHEN json_type(wording) = 'VARCHAR' THEN json_extract_string(wording, '$') END AS headline,
           json_extract_string(stamp, '$') AS written,
           CASE WHEN provider IN ('yahoo', 'finnhub') THEN
                    CASE WHEN regexp_full_match(CAST(stamp AS VARCHAR), '-?\d+')
                         THEN to_timestamp(greatest(least(CAST(written AS DOUBLE), 1e11), -1e10)) END
                WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                    THEN TRY_CAST(written AS TIMESTAMP) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                    THEN TRY_CAST(written AS TIMESTAMPTZ)
                ELSE try_strptime(written, '%a, %d %b %Y %H:%M:%S %z') END AS published_at
    FROM fields
)
SELECT response_id, pos, ticker, provider, published_at, headline,
       CASE WHEN provider <> 'yahoo' AND pos >= 100 THEN 'over_cap'
            WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN headline IS NULL OR (headline = '' AND provider <> 'twitter') THEN 'no_headline'
            WHEN published_at IS NULL THEN 'bad_time'
            WHEN provider <> 'twitter' AND published_at NOT BETWEEN
                TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-08-30 00:00:00+00'
                THEN 'out_of_range' END AS reason
FROM dated

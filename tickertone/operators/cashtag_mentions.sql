-- Every cashtag of the English posts that are no retweets, in upper case.
WITH pieces AS (
    SELECT DISTINCT post_id, created_at, body, string_split(body, '$') AS parts
    FROM social_posts
    WHERE lower(lang) = 'en' AND is_retweet IS NOT TRUE
)
SELECT post_id, created_at, body,
       upper(rtrim(regexp_extract(parts[place], '^[A-Za-z0-9.]*'), '.')) AS symbol
FROM (SELECT *, generate_subscripts(parts, 1) AS place FROM pieces)
WHERE place > 1 AND NOT regexp_matches(parts[place - 1], '[A-Za-z0-9]$')

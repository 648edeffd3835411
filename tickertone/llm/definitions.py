"""DuckDB SQL reference implementations of the jobs in ``queries``, where expressible. Tests compare the results."""

LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
WORDS = rf"regexp_extract_all({LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {WORDS} AS words FROM benchmark),
docs AS (SELECT doc_id, {WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

COMMON_LINE_REMOVAL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({LOWER_TEXT}, chr(10)) AS keys
    FROM documents
),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number,
           regexp_replace(unnest(keys), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split
),
common AS (SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""

URL_VERDICTS = """
WITH sites (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
patterns AS (
    SELECT unnest(['spam-*', 'casino.*', 'casino-*', '*.casino/*', '*.porn/*', '*.xxx/*', '*/ads/*', '*/cart/*',
                   '*/checkout/*', '*/login', '*/login/*', '*/wp-admin/*', '*/*.apk', '*/*.exe']) AS pattern
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns ON host || path LIKE replace(pattern, '*', '%')
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(site || prefix) DESC, length(pattern) DESC, pattern DESC) = 1
"""

# Covers every ``document_likelihoods`` column except ``score``, which depends on the filters. DuckDB has no
# CRC-32 function, so the checksum is computed bitwise from its polynomial, 3988292384.
UNIGRAM_LIKELIHOODS = rf"""
WITH docs AS (
    SELECT doc_id, list_append(regexp_extract_all({LOWER_TEXT}, '[^\x20\x09-\x0D]+'), ' end ') AS tokens,
           flatten([[(ord(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
),
folds AS (
    SELECT doc_id, tokens,
           list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295) AS remainder
    FROM docs
),
tokens AS (SELECT doc_id, xor(remainder, 4294967295) % 10 = 0 AS held_out, unnest(tokens) AS token FROM folds),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 1e-1) / (SELECT sum(n) + 1e-1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 100 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
),
counted AS (
    SELECT part, filter_order, step,
           sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
           sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
           sum(if(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
           sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(arrives AND fails AND good, n, 0))::BIGINT AS good_lost,
           sum(if(arrives AND fails AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS "filter"
FROM counted
"""

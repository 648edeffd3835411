-- The sentiment of each row of a table "texts".
-- uses: text_words
WITH looked_up AS (
    SELECT text, word, token, place, kind, weight,
           CASE WHEN kind = 'booster' THEN weight ELSE 0 END AS boost,
           CASE WHEN kind = 'negator' THEN -0.74e0 ELSE 1 END AS flip
    FROM text_words LEFT JOIN lexicon USING (token)
), in_context AS (
    SELECT text, place, kind,
           weight + CASE WHEN word = upper(word) AND word <> token AND text <> upper(text)
                         THEN sign(weight) * 0.733e0 ELSE 0 END AS v0,
           lag(boost, 1, 0) OVER reading AS boost_1, lag(flip, 1, 1) OVER reading AS flip_1,
           lag(boost, 2, 0) OVER reading AS boost_2, lag(flip, 2, 1) OVER reading AS flip_2,
           lag(boost, 3, 0) OVER reading AS boost_3, lag(flip, 3, 1) OVER reading AS flip_3,
           min(place) FILTER (token = 'but') OVER (PARTITION BY text) AS but_at
    FROM looked_up
    WINDOW reading AS (PARTITION BY text ORDER BY place)
), modified AS (
    SELECT text, place,
           (v0 + sign(v0) * boost_1) * flip_1 AS v1,
           (v1 + sign(v1) * boost_2 * 0.95e0) * flip_2 AS v2,
           (v2 + sign(v2) * boost_3 * 0.9e0) * flip_3 AS v3,
           CASE WHEN place < but_at THEN 0.5e0 WHEN place > but_at THEN 1.5e0 ELSE 1 END AS share
    FROM in_context
    WHERE kind = 'valence'
), summed AS (
    SELECT text, sum(v3 * share ORDER BY place) AS plain,
           length(text) - length(replace(text, '!', '')) AS exclamations,
           length(text) - length(replace(text, '?', '')) AS questions
    FROM modified
    GROUP BY text
), emphasized AS (
    SELECT text,
           plain + sign(plain) * (
               least(exclamations, 4) * 0.292e0
               + CASE WHEN questions > 3 THEN 0.96e0 WHEN questions > 1 THEN questions * 0.18e0
                      ELSE 0 END) AS s
    FROM summed
    WHERE abs(plain) > 1e-9
)
SELECT text, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment
FROM texts LEFT JOIN emphasized USING (text)

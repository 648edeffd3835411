-- The words of each row of a table "texts", numbered from 1.
WITH split AS (
    SELECT text,
           list_filter(
               list_transform(
                   regexp_split_to_array(text, '[[:space:]]+'),
                   lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
               lambda word: word <> '') AS words
    FROM texts
)
SELECT text, word, lower(word) AS token, place
FROM (SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)

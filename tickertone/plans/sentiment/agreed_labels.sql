-- Each judged text with its commonest verdict, unless two are equally common.
WITH votes AS (
    SELECT headline AS text, label, count(DISTINCT label_id) AS n
    FROM labelled_headlines
    WHERE headline <> '' AND label IN ('negative', 'neutral', 'positive')
    GROUP BY ALL
), commonest AS (
    SELECT * FROM votes QUALIFY n = max(n) OVER (PARTITION BY text)
)
SELECT text, min(label) AS label FROM commonest GROUP BY text HAVING count(*) = 1

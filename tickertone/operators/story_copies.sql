-- The collected headlines that have a time and a text, with their UTC day.
SELECT *, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS news_date
FROM headlines
WHERE published_at IS NOT NULL AND headline <> ''

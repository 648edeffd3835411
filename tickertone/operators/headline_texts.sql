-- The distinct texts of the headline archive.
SELECT DISTINCT headline AS text FROM headlines WHERE headline IS NOT NULL

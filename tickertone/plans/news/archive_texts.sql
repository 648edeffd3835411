-- The distinct texts of the matching articles and posts.
-- uses: archive_matches
SELECT DISTINCT headline AS text FROM archive_matches

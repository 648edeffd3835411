-- The distinct bodies of the posts.
SELECT DISTINCT body AS text FROM social_posts WHERE body IS NOT NULL

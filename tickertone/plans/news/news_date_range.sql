-- The usable news in each run request's range.
-- uses: request_arguments, story_copies
SELECT request_id,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT (published_at, headline)) FILTER (item_id IS NOT NULL) AS n_stories,
       min(published_at) AS first_at, max(published_at) AS last_at
FROM request_arguments request
LEFT JOIN story_copies item
       ON item.ticker = request.ticker
      AND published_at AT TIME ZONE 'UTC'
          BETWEEN CAST(start_date AS TIMESTAMP) AND CAST(end_date AS TIMESTAMP)
GROUP BY request_id

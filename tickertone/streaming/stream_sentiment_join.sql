-- The stored bars with their news once both streams have arrived.
-- uses: sentiment_join
SELECT * FROM sentiment_join

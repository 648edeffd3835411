-- The feature rows that lack nothing.
-- uses: unfilled_features
SELECT * FROM unfilled_features WHERE COLUMNS(*) IS NOT NULL

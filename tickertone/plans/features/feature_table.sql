-- The feature rows, with missing values as 0.
-- uses: unfilled_features
SELECT ticker, trade_date, coalesce(COLUMNS(* EXCLUDE (ticker, trade_date)), 0)
FROM unfilled_features

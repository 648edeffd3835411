-- The 20-bar mean of every bar, and the bands two deviations around it.
-- uses: price_series
SELECT ticker, trade_date, adj_close,
       CASE WHEN bar_no >= 20 THEN list_avg(prices_so_far[-20:]) END AS middle_band,
       middle_band + 2 * list_stddev_pop(prices_so_far[-20:]) AS upper_band,
       middle_band - 2 * list_stddev_pop(prices_so_far[-20:]) AS lower_band
FROM price_series

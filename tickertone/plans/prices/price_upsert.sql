-- The stored table after all batches: the current bars.
-- uses: current_bars
SELECT * FROM current_bars

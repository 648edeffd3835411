-- The stored indicators once all bars have arrived.
-- uses: technical_indicators
SELECT * FROM technical_indicators

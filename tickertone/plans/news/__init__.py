"""Jobs that ingest, store and count news and match it to tickers."""

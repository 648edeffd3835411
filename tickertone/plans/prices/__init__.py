"""Jobs that load, store, validate and summarize prices."""

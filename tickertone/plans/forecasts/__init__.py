"""Jobs that train, tune, compare and apply direction models."""

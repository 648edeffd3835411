"""Jobs that build the feature table and the training datasets."""

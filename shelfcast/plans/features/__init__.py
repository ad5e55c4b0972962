"""Jobs that build the training table and its feature groups."""

"""Jobs that train and validate models."""

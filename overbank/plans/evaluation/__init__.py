"""Jobs that evaluate predictions from externally trained models."""

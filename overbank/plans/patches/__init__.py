"""Jobs that process the labelled patch archive."""

"""Jobs that process rainfall, river and soil moisture readings."""

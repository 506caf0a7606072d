"""Jobs that process delivered files: exports, rasters, saved layers and patch chunks."""

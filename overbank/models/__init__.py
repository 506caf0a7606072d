"""MLlib models, model persistence and reporting."""

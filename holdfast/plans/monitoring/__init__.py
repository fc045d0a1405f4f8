"""Jobs that monitor data drift and model performance."""

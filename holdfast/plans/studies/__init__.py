"""Jobs that process tracked trials and model registry events across studies."""

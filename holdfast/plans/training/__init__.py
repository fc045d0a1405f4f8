"""Jobs that train, tune and release models."""

"""Jobs that score customers with the exported production model and explain its scores."""

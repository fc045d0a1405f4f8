"""Jobs that load and verify the prediction store."""

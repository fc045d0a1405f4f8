"""Orchestration of the stages from file ingestion to prediction, run end to end or by name."""

"""Ingestion jobs for incoming CSV files."""

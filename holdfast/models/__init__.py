"""Fitting, tuning, registering and releasing Spark ML models."""

"""Row-level column expressions shared across operators."""

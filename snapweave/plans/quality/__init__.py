"""Data quality checks for the raw tables."""

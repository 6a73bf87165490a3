"""Name search across all source tables."""

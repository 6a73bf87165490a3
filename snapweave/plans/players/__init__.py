"""Basketball career jobs, built on source data with one row per player and season."""

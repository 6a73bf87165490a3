"""User activity, growth, funnels and dashboards derived from page hits."""

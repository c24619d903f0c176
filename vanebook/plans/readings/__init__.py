"""Daily loads, data quality checks and aggregations for the weather reading history."""

"""Customer analytics that break down the report's active and activated user counts."""

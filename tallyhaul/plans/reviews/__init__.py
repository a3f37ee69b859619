"""Analysis of customer ratings and review comments."""

"""Data quality checks for the price feed, loads and stored tables."""

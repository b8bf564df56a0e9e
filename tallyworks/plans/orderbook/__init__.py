"""Data quality checks for captured order book messages."""

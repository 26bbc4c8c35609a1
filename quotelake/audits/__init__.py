"""Data quality checks and change history for vendor responses and stored tables."""

"""Data quality checks for the staged records and the stored tables."""

"""The feature matrix and its summary statistics."""

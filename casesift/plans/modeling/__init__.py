"""Training, tuning, scoring and analysis jobs for the severity model."""

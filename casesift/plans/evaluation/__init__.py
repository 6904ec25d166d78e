"""Evaluation of stored risk scores against observed outcomes."""

"""Ingestion of staged report files into the five typed tables."""

"""Severity models. Row-level data stays on the executors; only fitted models and summary statistics are collected."""

"""Structured Streaming jobs.

Each job stores its checkpoint and tables in `output_dir`. When rerun with the same directory, it processes only new
input, with exactly-once output regardless of how the previous run ended. By default a job processes all available
input, stops and returns its table; with a trigger `interval` such as "1 minute" it keeps running.
"""

"""Readers and writers.

A *data folder* holds each input under a fixed name. Tables are `<name>.parquet`. File-based inputs
(manifests, archives, report files, text relations) are either such a table with one row per file or line, or a
plain folder `<name>/` of raw files. Jobs write in the same layout, so one job's output folder is the next job's
data folder.
"""

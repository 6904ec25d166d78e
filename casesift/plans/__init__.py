"""Batch jobs, organised into one package per pipeline stage.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Where a job can be expressed in plain SQL,
the equivalent query is stored alongside it as `<job>.sql` and the tests compare their results.
"""

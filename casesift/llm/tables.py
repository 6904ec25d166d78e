"""Inputs for the corpus jobs: tables in a data directory, and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casesift.errors import MissingInputError
from casesift.sources.tables import require_tables, scan_table


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table with all of its stored columns."""
    require_tables(spark, data_dir, table_name)
    return scan_table(spark, data_dir, table_name)


def tokenizer_file(filename: str) -> Path:
    """Locate a tokenizer file on the submitting machine. Relative paths are resolved against `TOKENIZER_DIR`."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), filename)
    if not path.is_file():
        raise MissingInputError(
            f"no tokenizer file {path}; give its full path or set TOKENIZER_DIR"
        )
    return path

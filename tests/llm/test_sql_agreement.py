"""Tests that corpus jobs with a reference SQL query match that query's results in DuckDB."""

import duckdb
import pytest

from casesift.catalog import load_sql
from casesift.llm.jobs import near_duplicate_groups, nearest_embeddings
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir


@pytest.mark.parametrize(
    "job, table",
    [(near_duplicate_groups, "documents"), (nearest_embeddings, "embeddings")],
)
def test_job_matches_reference_sql_on_sample(spark, job, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir('sf0.01')}/{table}.parquet").create_view(
            table
        )
        expected = connection.sql(load_sql(job.__name__)).to_arrow_table()
    result_df = job(spark, sample_dir("sf0.01"))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_sorted_rows(expected))

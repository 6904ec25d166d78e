"""Helpers for building test inputs and comparing results. All test reports, names and addresses are synthetic."""

import io
import json
import math
import os
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from casesift.catalog import load_sql
from casesift.schemas import TABLE_SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_parquet_part(
    data_dir: Path, table_name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append rows (dicts or tuples) to a table in `data_dir` as a single Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(TABLE_SCHEMAS[table_name].names, row))
        )
        for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(table, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet"
    )


def create_data_dir(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Create a data directory from the given tables, writing any omitted tables as empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_part(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_report_json(*reports: object) -> str:
    """Build the JSON content of a report file."""
    return json.dumps({"meta": {"results": {"skip": 0}}, "results": list(reports)})


def make_raw_file_row(path: str, content: str, is_link: bool = False) -> tuple:
    """Build a row for the `raw_files` table."""
    return path, is_link, parse_utc_timestamp("2026-01-01"), content


def make_manifest_json(*entries: object) -> str:
    """Build a JSON manifest listing the given drug-event archives."""
    return json.dumps(
        {"results": {"drug": {"event": {"partitions": list(entries)}}}}, indent=2
    )


def make_zip_archive(members: Mapping[str, str | bytes]) -> bytes:
    """Build an uncompressed ZIP archive in memory."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match `expected`, ignoring order and comparing floats to nine significant digits."""
    actual_rows = collect_sorted_rows(result_df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def reference_average_precision(
    scores: Sequence[float], labels: Sequence[int]
) -> float:
    """Compute average precision, using the score of each positive row as an inclusive threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's columns and rows match the reference SQL query of the same name."""
    expected = run_sql(load_sql(job_name), data_dir)
    assert (
        result_df.columns == expected.column_names
    ), f"got {result_df.columns}, expected {expected.column_names}"
    assert_rows_equal(result_df, collect_sorted_rows(expected))


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row: Sequence) -> list[str]:
    return [
        (
            f"{value + 0.0:.8e}"
            if isinstance(value, (int, float))
            else str([value and str(value)])
        )
        for value in row
    ]

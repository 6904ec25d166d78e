"""Read and write Parquet tables in a data directory, or in a catalog database specified as 'catalog:<database>'."""

import logging
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from casesift import paths
from casesift.errors import JobError, MissingInputError
from casesift.execution import run_concurrently, create_literal_df
from casesift.functions.codes import is_valid_score
from casesift.schemas import CASE_TABLE_SCHEMAS, TABLE_SCHEMAS
from casesift.session import SKEW_JOIN_SETTINGS, default_settings

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a directory of them."""
    return f"{base_dir}/{name}.parquet"


def is_catalog_source(data_dir: str) -> bool:
    """Return whether `data_dir` refers to a catalog database rather than a directory."""
    return bool(_parse_database_name(data_dir))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir`."""
    if database := _parse_database_name(data_dir):
        return spark.catalog.tableExists(f"{database}.{name}")
    return paths.exists(spark, table_path(data_dir, name))


def is_complete(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Return whether the table exists and is not the partial output of an interrupted write."""
    child_names = paths.list_child_names(spark, table_path(base_dir, name))
    return bool(child_names) and "_temporary" not in child_names


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Fail fast if any of the tables are missing, listing all missing tables in the error."""
    missing = [
        f"{name}.parquet" for name in names if not has_table(spark, data_dir, name)
    ]
    if missing:
        raise MissingInputError(
            f"missing input tables in {data_dir}: {', '.join(missing)}"
        )


def require_distinct_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Raise `JobError` if a job would overwrite its own input tables."""
    if not _parse_database_name(data_dir) and paths.qualify_path(
        spark, output_dir
    ) == paths.qualify_path(spark, data_dir):
        raise JobError("this job needs an output folder other than the data folder")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas, in the requested order."""
    require_tables(spark, data_dir, *names)
    return [scan_table(spark, data_dir, name, TABLE_SCHEMAS[name]) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_if_present(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if has_table(spark, data_dir, name):
        return scan_table(spark, data_dir, name, schema)
    return create_literal_df(spark, [], schema)


def read_case_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five normalized case tables, keyed by name."""
    return dict(
        zip(CASE_TABLE_SCHEMAS, read_tables(spark, data_dir, *CASE_TABLE_SCHEMAS))
    )


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored risk scores, keeping only those in [0, 1]."""
    return read_table(spark, data_dir, "risk_scores").filter(
        is_valid_score(col("score"))
    )


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case filings from additional senders, adding `report_id` as `filing_id` cast to string."""
    return read_table(spark, data_dir, "case_filings").withColumn(
        "report_id", col("filing_id").cast("string")
    )


def register_case_tables(spark: SparkSession, data_dir: str) -> None:
    """Register the five case tables as temp views with their stored schemas, replacing views of the same name.

    The views read the Parquet files in place, so no data is copied and the files behind replaced views are untouched.
    """
    require_tables(spark, data_dir, *CASE_TABLE_SCHEMAS)
    table_dfs = run_concurrently(
        spark, lambda name: scan_table(spark, data_dir, name), CASE_TABLE_SCHEMAS
    )
    for name, df in zip(CASE_TABLE_SCHEMAS, table_dfs):
        df.createOrReplaceTempView(name)


def list_tables(spark: SparkSession) -> list[str]:
    """Return the sorted names of the tables available to SQL in this session."""
    return sorted({row.tableName for row in spark.sql("SHOW TABLES").collect()})


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    path = table_path(output_dir, name)
    with default_settings(df.sparkSession, SKEW_JOIN_SETTINGS):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently and return DataFrames backed by the written files."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: write_table(tables[name], output_dir, name), tables
            ),
        )
    )


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str,
    location: str | None = None,
    buckets: int | None = None,
) -> str:
    """Overwrite tables in a catalog database and return 'catalog:<database>' for use as a `data_dir`.

    Each table is written to its own subdirectory of `location`, which defaults to the database location. With
    `buckets`, the data is shuffled by `report_id` once on write, so per-report aggregations and joins such as the
    feature matrix need no shuffle. The trade-off is that each bucket is read by a single task, so bucketing suits data
    in which no single report is very large.
    """
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    root = (
        paths.qualify_path(spark, location)
        if location
        else unquote(spark.catalog.getDatabase(database).locationUri)
    )

    def save_table(name: str) -> None:
        writer = tables[name].write
        if buckets:
            # Rebalance to avoid small files: a plain write would create one file per bucket per input task.
            bucketed_df = tables[name].withColumn(
                "_bucket", pmod(F.hash("report_id"), lit(buckets))
            )
            rebalanced_df = bucketed_df.hint("rebalance", "_bucket").drop("_bucket")
            writer = rebalanced_df.write.bucketBy(buckets, "report_id").sortBy(
                "report_id"
            )
        # An explicit path allows overwriting existing files that are not registered in the catalog.
        writer.saveAsTable(
            f"{database}.{name}", "parquet", "overwrite", path=f"{root}/{name}"
        )

    run_concurrently(spark, save_table, tables)
    return CATALOG_PREFIX + database


def audit_folder(output_dir: str) -> str:
    """Return the directory for a job's audit tables: statuses, rejected rows and summary metrics."""
    return f"{output_dir}/audit"


def write_audit_metrics(
    spark: SparkSession, metrics: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write small summary tables to the audit directory and log their rows."""

    def write_and_log(name: str) -> None:
        for row in write_table(metrics[name], audit_folder(output_dir), name).collect():
            log.info("%s: %s", name, row.asDict())

    run_concurrently(spark, write_and_log, metrics)


def scan_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given schema, or with its stored schema if none is given."""
    if database := _parse_database_name(data_dir):
        df = spark.table(f"{database}.{name}")
        return df.to(schema) if schema else df
    return spark.read.load(table_path(data_dir, name), "parquet", schema)


def _parse_database_name(data_dir: str) -> str | None:
    location = str(data_dir)
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )

"""Helpers for materialization, caching, partitioning and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casesift import paths
from casesift.errors import JobError
from casesift.session import SKEW_JOIN_SETTINGS, default_settings, is_local_mode

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_ACTIONS = 8

# A narrow row that takes 5 bytes on disk and 20 in a shuffle needs over 100 bytes of memory during aggregation.
GROUPED_TASK_ROWS = 750_000
GROUPED_TASK_BYTES = "12m"

# Paths of the intermediate tables created in the innermost `temporary_intermediates` block.
_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise JobError(
            f"set {CHECKPOINT_DIR_CONF} to a folder on storage that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casesift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application ID to simplify expiring old runs."""
    return f"{get_checkpoint_dir(spark)}/casesift-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate Parquet table in the checkpoint directory and read it back.

    The table survives executor loss and truncates the lineage. Later scans benefit from column pruning, and the
    planner uses the table's actual size when deciding whether to broadcast it.
    """
    path = new_scratch_path(rows.sparkSession, "intermediate")
    with default_settings(rows.sparkSession, SKEW_JOIN_SETTINGS):
        rows.write.mode("errorifexists").parquet(path)
    _intermediate_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` creates in this block and delete them on exit. Job outputs are kept.

    Results may depend on those tables, so they must be consumed inside the block. Jobs running concurrently in other
    threads are not affected.
    """
    created_paths = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = paths.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def releases_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables when it returns. The result must not depend on them."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with temporary_intermediates(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    # Without this, AQE does not coalesce shuffle partitions in a cached plan, and writing it produces small files.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so one job's straggler tasks do not leave the cluster idle."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Size scan and shuffle partitions in this block by the stored tables' row count rather than the core count.

    This bounds the size of each task's hash tables as the input grows. Explicit session settings take precedence.
    """
    spark = tables[0].sparkSession
    num_tasks = sum(table.count() for table in tables) // GROUPED_TASK_ROWS
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        INITIAL_PARTITIONS_CONF: str(max(num_tasks, get_parallelism(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": GROUPED_TASK_BYTES,
        # With this many groups, lookups in the small first-level aggregation hash map nearly always miss.
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


def repartition_for_hash_join(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys from a stored table and repartition it once by `key` for aggregations and a shuffle hash join.

    The join avoids a sort but holds each partition in memory, so partition sizes are checked first. If key skew or too
    few partitions would make one too large, repartitioning is skipped so rows can be aggregated before the shuffle.
    """
    conf = df.sparkSession.conf
    non_null_df = df.where(col(key).isNotNull())
    num_partitions = int(
        conf.get(INITIAL_PARTITIONS_CONF, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    partition_sizes = (
        non_null_df.groupBy(pmod(F.hash(key), lit(num_partitions))).count().collect()
    )
    if any(row_count > 2 * GROUPED_TASK_ROWS for _, row_count in partition_sizes):
        return non_null_df
    return non_null_df.repartition(key).hint("shuffle_hash")


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged.

    Small files often have a single row group, which one task reads regardless of the number of splits. Partitioning
    by `keys` avoids a second shuffle in a later join on those keys.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(
        get_parallelism(df.sparkSession) if keys else num_cores, *keys
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and scans need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)

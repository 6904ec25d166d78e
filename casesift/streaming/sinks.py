"""Exactly-once streaming sinks on plain Parquet.

Spark replays a micro-batch with the same id and rows until it is committed. Each batch writes to its own `batch=<id>`
directory, which makes writes idempotent: a retry overwrites only its previous attempt. Readers see only completed
directories.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by
from pyspark.sql.types import StructType

from casesift import paths
from casesift.errors import MissingInputError
from casesift.execution import (
    cached,
    run_concurrently,
    create_literal_df,
    temporary_intermediates,
)
from casesift.frames import union_with_tag
from casesift.session import default_settings

# Keep unbounded state on disk in RocksDB, and upload only its changelog after each batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_PREFIX = "batch="
MERGED_PREFIX = "merged="

Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None,
    poll: Callable[[], None] = lambda: None,
) -> None:
    """Pass new and updated rows to `write_batch` until the input is drained, or every `interval` until stopped.

    `poll` may add input to the stream. It runs before the query starts and every `interval`, never during a batch.
    """
    spark, lock = stream.sparkSession, Lock()

    def run_with_lock(func: Callable[..., None], *args: object) -> None:
        with lock, temporary_intermediates(spark):
            func(*args)

    poll_seconds = (
        spark.range(1).select(expr(f"INTERVAL {interval}")).first()[0].total_seconds()
        if interval
        else None
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    run_with_lock(poll)
    with default_settings(spark, STATE_STORE_SETTINGS):
        query = writer.foreachBatch(
            lambda batch_df, batch_id: run_with_lock(write_batch, batch_df, batch_id)
        ).start()
    try:
        while interval and not query.awaitTermination(max(poll_seconds, 1)):
            run_with_lock(poll)
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchFolders:
    """A directory with one Parquet subdirectory per micro-batch. Readers may omit `schema` once a batch exists."""

    spark: SparkSession
    path: str
    schema: StructType | None = field(default=None, kw_only=True)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").options(**paths.SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(batch_id)
        )

    def _load(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan(list(map(self._folder, batch_ids)))

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if directories:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*directories)
        if self.schema:
            return create_literal_df(self.spark, [], self.schema)
        raise MissingInputError(f"no finished batch in {self.path}")

    def _finished(self) -> range:
        """Return the ids of completed batches. Batches run sequentially, so only the latest can be incomplete."""
        names = [
            name
            for name in paths.list_child_names(self.spark, self.path)
            if name.startswith(BATCH_PREFIX)
        ]
        latest_id = max(
            (int(name.removeprefix(BATCH_PREFIX)) for name in names), default=0
        )
        return range(
            latest_id + 1
            if paths.has_success_marker(self.spark, self._folder(latest_id))
            else latest_id
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_PREFIX}{batch_id}"


class AppendTable(BatchFolders):
    """A table to which every batch adds its rows. A batch folder must not expire until `compact` has merged it."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch."""
        self._store(df, batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all completed batches."""
        merged_dirs, merged_count = self._merged()
        return self._scan(
            [*merged_dirs, *self._batch_folders(self._finished()[merged_count:])]
        )

    def compact(self) -> range:
        """Merge the batches since the last compaction into a few large files, and return all merged batch ids.

        Their `batch=` directories are then safe to delete, but are not deleted here. Each row is rewritten once. The
        stream can keep running because the latest completed batch, which Spark could still replay, is excluded. Output
        from an interrupted compaction is ignored. Do not run compactions concurrently.
        """
        _, merged_count = self._merged()
        pending_ids = self._finished()[merged_count:-1]
        if pending_ids:
            writer = (
                self._scan(self._batch_folders(pending_ids))
                .hint("rebalance")
                .write.options(**paths.SUCCESS_MARKER_OPTIONS)
            )
            writer.parquet(
                f"{self.path}/{MERGED_PREFIX}{pending_ids[0]}-{pending_ids[-1]}-{uuid.uuid4().hex}"
            )
        return range(merged_count + len(pending_ids))

    def _merged(self) -> tuple[list[str], int]:
        """Return the completed merged directories that are contiguous from batch 0, and their total batch count."""
        names = [
            name
            for name in paths.list_child_names(self.spark, self.path)
            if name.startswith(MERGED_PREFIX)
        ]
        batch_ranges = sorted(
            (*map(int, name.removeprefix(MERGED_PREFIX).split("-")[:2]), name)
            for name in names
        )
        merged_dirs, merged_count = [], 0
        for first_id, last_id, name in batch_ranges:
            if first_id == merged_count and paths.has_success_marker(
                self.spark, f"{self.path}/{name}"
            ):
                merged_dirs.append(f"{self.path}/{name}")
                merged_count = last_id + 1
        return merged_dirs, merged_count

    def _batch_folders(self, batch_ids: Sequence[int]) -> list[str]:
        existing_names = set(paths.list_child_names(self.spark, self.path))
        if missing_ids := [
            batch_id
            for batch_id in batch_ids
            if f"{BATCH_PREFIX}{batch_id}" not in existing_names
        ]:
            raise MissingInputError(
                f"{self.path} has lost the batches {missing_ids[:10]}; unmerged ones must not expire"
            )
        return list(map(self._folder, batch_ids))


@dataclass(frozen=True)
class UpsertTable(BatchFolders):
    """A merge-on-read table with one row per key, where rows from later batches replace earlier ones.

    Each batch writes only a delta, so its cost does not grow with the table. Every `snapshot_every` batches, a full
    snapshot is written instead. This bounds the number of directories merged on read and makes older ones obsolete.
    """

    keys: Sequence[str]
    snapshot_every: int = 16

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has at most one row per key."""
        if batch_id and batch_id % self.snapshot_every == 0:
            df = self._merge([*self._layers(batch_id - 1), df])
        self._store(df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        completed_ids = self._finished()
        return (
            self._merge(self._layers(completed_ids[-1]))
            if completed_ids
            else self._load([])
        )

    def _layers(self, last_id: int) -> list[DataFrame]:
        return [
            self._load([batch_id])
            for batch_id in range(last_id - last_id % self.snapshot_every, last_id + 1)
        ]

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        """Apply the deltas to the snapshot in the first layer. The changes are usually small enough to broadcast."""
        snapshot_df, *deltas = layers
        if not deltas:
            return snapshot_df
        latest_exprs = [
            max_by(name, "_layer").alias(name)
            for name in snapshot_df.columns
            if name not in self.keys
        ]
        changes_df = (
            union_with_tag(dict(enumerate(deltas)), "_layer")
            .groupBy(*self.keys)
            .agg(*latest_exprs)
        )
        return (
            snapshot_df.join(changes_df, list(self.keys), "left_anti")
            .unionByName(changes_df)
            .select(snapshot_df.columns)
        )


class SummaryTable(BatchFolders):
    """A small table that is fully rewritten by each batch."""

    def write(self, df: DataFrame, batch_id: int, combine: Transform) -> None:
        """Union the batch with the previous version, apply `combine` and write the result as a new version."""
        if batch_id:
            df = df.union(self._load([batch_id - 1]).select(df.columns))
        self._store(combine(df), batch_id)

    def read(self) -> DataFrame:
        """Return the latest completed version."""
        return self._load(self._finished()[-1:])


def append_stream(
    stream: DataFrame, output_dir: str, name: str, interval: str | None
) -> DataFrame:
    """Append a stream to the named table and return that table."""
    table = AppendTable(
        stream.sparkSession, f"{output_dir}/{name}", schema=stream.schema
    )
    run_stream(stream, table.write, output_dir, name, interval)
    return table.read()


def upsert_stream(
    stream: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
    interval: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into the named table and return that table. The grouping `keys` must be non-null."""
    table = UpsertTable(
        stream.sparkSession, f"{output_dir}/{name}", keys, schema=stream.schema
    )
    run_stream(stream, table.write, output_dir, name, interval)
    return table.read()


def summarize_stream(
    stream: DataFrame,
    reduce_batch: Transform,
    combine: Transform,
    output_dir: str,
    name: str,
    interval: str | None,
) -> DataFrame:
    """Reduce each batch to a few rows, merge them into the named table with `combine`, and return that table."""
    spark = stream.sparkSession
    template_df = combine(reduce_batch(create_literal_df(spark, [], stream.schema)))
    table = SummaryTable(spark, f"{output_dir}/{name}", schema=template_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(reduce_batch(batch_df), batch_id, combine)

    run_stream(stream, write_batch, output_dir, name, interval)
    return table.read()


def fan_out_stream(
    stream: DataFrame,
    split_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    output_dir: str,
    name: str,
    interval: str | None,
    prepare: Transform = lambda batch_df: batch_df,
    poll: Callable[[Mapping[str, AppendTable]], None] = lambda tables: None,
) -> dict[str, DataFrame]:
    """Fan out a stream to several append-only tables under `name`, and return those tables.

    Each batch is transformed once by `prepare`, then split into one DataFrame per table by `split_batch`. `poll` works
    as in `run_stream`, but receives the tables.
    """
    spark = stream.sparkSession
    templates = split_batch(prepare(create_literal_df(spark, [], stream.schema)))
    tables = {
        target: AppendTable(
            spark, f"{output_dir}/{name}/{target}", schema=templates[target].schema
        )
        for target in templates
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare(batch_df)) as prepared_df:
            outputs = split_batch(prepared_df)
            run_concurrently(
                spark,
                lambda target: tables[target].write(outputs[target], batch_id),
                tables,
            )

    run_stream(stream, write_batch, output_dir, name, interval, lambda: poll(tables))
    return {target: table.read() for target, table in tables.items()}

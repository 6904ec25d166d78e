"""File-based streaming sources."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import LongType, StructType

from casesift import paths
from casesift.execution import materialize
from casesift.frames import union_all
from casesift.functions.codes import is_valid_score
from casesift.schemas import TABLE_SCHEMAS, TEXT, nullable_struct
from casesift.sources.report_files import StagingArea, is_report_file
from casesift.sources.tables import (
    has_table,
    read_if_present,
    require_tables,
    table_path,
)
from casesift.tasks import ship_module_to_executors

FILE_ARRIVAL_SCHEMA = nullable_struct(path=TEXT, size=LongType())
FILES_PER_BATCH = 1000

# By default Spark ignores files over a week older than the newest one seen, which can skip files moved in later.
MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that picks up each Parquet file added to it."""
    require_tables(spark, data_dir, name)
    return _stream_parquet(spark, data_dir, name, TABLE_SCHEMAS[name], files_per_batch)


def stream_scores(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the risk scores, keeping only those in [0, 1]."""
    return stream_table(spark, data_dir, "risk_scores", files_per_batch).filter(
        is_valid_score(col("score"))
    )


@dataclass(frozen=True)
class ReportFileStream:
    """Streaming source for the loose and packed report files in a staging area. Each path is ingested once.

    Spark's file source skips some file names and fails on others, so loose files are discovered by directory listing.
    Their paths are appended to the `loose_files` manifest table in `state_dir`, which the stream reads instead.
    """

    area: StagingArea
    state_dir: str
    files_per_batch: int

    def discover(self, read_ingested: Callable[[], DataFrame]) -> None:
        """Add non-empty loose files to the manifest, unless their `path` is already listed or ingested."""
        if not paths.exists(self.area.spark, self.area.folder):
            return
        known_paths_df = (
            self._announced().select("path").union(read_ingested().select("path"))
        )
        new_files_df = materialize(
            self.area.loose_report_files()
            .filter("size > 0")
            .join(known_paths_df, "path", "left_anti")
        )
        if not new_files_df.isEmpty():
            writer = new_files_df.select("path", "size").write.option(
                "maxRecordsPerFile", self.files_per_batch
            )
            writer.mode("append").parquet(table_path(self.state_dir, "loose_files"))

    def stream(self) -> DataFrame:
        """Stream the `path` of each new file, with `content` for packed files or `size` for loose files."""
        spark = self.area.spark
        packed_df = _stream_parquet(
            spark,
            self.area.data_dir,
            "raw_files",
            TABLE_SCHEMAS["raw_files"],
            self.files_per_batch,
        )
        packed_df = packed_df.filter(
            is_report_file(col("path")) & (col("content") != "")
        ).select("path", "content")
        return union_all(
            [
                packed_df,
                _stream_parquet(
                    spark, self.state_dir, "loose_files", FILE_ARRIVAL_SCHEMA, 1
                ),
            ]
        )

    def read(self, batch_df: DataFrame) -> DataFrame:
        """Read the report files in a micro-batch."""
        packed_df = batch_df.filter(col("size").isNull()).drop("size")
        if not has_table(self.area.spark, self.state_dir, "loose_files"):
            return self.area.read(packed_df)
        return self.area.read(
            packed_df,
            batch_df.filter(col("size").isNotNull()),
            hiding=self._announced(),
        )

    def _announced(self) -> DataFrame:
        return read_if_present(
            self.area.spark, self.state_dir, "loose_files", FILE_ARRIVAL_SCHEMA
        )


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate by `delivery_id`, regardless of how late the duplicates arrive.

    Spark's stateful deduplication has no map-side step, so every duplicate is shuffled to the task that owns the id.
    Deduplicating within each Arrow batch first prevents skew from a delivery that is resent in a loop; only the ids
    leave the JVM for this. The state stores only ids and has no watermark, because duplicates can arrive months late.
    """
    is_first = arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    return deliveries_df.filter(is_first("delivery_id")).dropDuplicates(["delivery_id"])


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def _stream_parquet(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # The file source rejects a plain path to a single file, but a glob works for a file, a directory or a missing path.
    return reader.schema(schema).parquet(f"{base_dir}/{{{name}}}.parquet")


ship_module_to_executors(__name__)

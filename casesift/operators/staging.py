"""Resumable extraction of archives into the staging folder.

Each archive is read once, by a task that extracts it to temp files. Later steps only join on paths and move files.

If two archives contain a member with the same name, the one from the greatest URL must win, even across interrupted
runs. Each run therefore appends *claims*, one row per member, to a write-ahead journal in the folder before moving
temp files into place. A later run reconciles the journal with the folder and completes archives with missing files.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    lit,
    md5,
    octet_length,
    pmod,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from casesift import paths
from casesift.execution import (
    create_literal_df,
    materialize,
    get_parallelism,
    repartition_if_small,
)
from casesift.frames import lookup_join, union_all
from casesift.functions.text import extracted_file_name
from casesift.sources.archives import unpack_to_temp_files
from casesift.sources.download import download
from casesift.sources.folders import WORK_FOLDER, Folder, draft_folder
from casesift.sources.report_files import StagingArea
from casesift.tasks import flat_map

# `displaced_ns` is the modification time of the file that existed at `path` when it was claimed, if any.
CLAIM_SCHEMA = "url string, target string, path string, displaced_ns long"

# Byte limits for a path segment and for a path relative to the folder, safe on all common file systems.
LONGEST_NAME, LONGEST_PATH = 255, 768
SCHEMES_WITHOUT_COLONS = ("hdfs", "viewfs")
DOWNLOADS_PER_CONNECTION = 8


@dataclass(frozen=True)
class ArchiveSource:
    """A source of archives. `fetch` returns the `url` and `content` of each requested URL that is available.

    Archives are committed in batches of about `at_once`, so an interruption loses at most one batch.
    """

    fetch: Callable[[DataFrame], DataFrame]
    at_once: int | None = None


def create_table_source(archives: DataFrame) -> ArchiveSource:
    """Create a source that reads archives from a table, shuffling their content at most once."""
    return ArchiveSource(
        lambda urls: repartition_if_small(archives, "url").join(urls, "url")
    )


def create_remote_source(connections: int) -> ArchiveSource:
    """Create a source that downloads each archive in the task that extracts it."""
    return ArchiveSource(
        partial(download, connections=connections),
        connections * DOWNLOADS_PER_CONNECTION,
    )


def unpack_archives(
    urls: DataFrame, source: ArchiveSource, staging: StagingArea
) -> DataFrame:
    """Extract the archives missing from the staging area and return the status of each URL.

    `status` is 'skipped' if the URL's `target` file is already staged or comes from a smaller URL in this run,
    'failed' if the archive is unavailable or corrupt, and 'extracted' otherwise.
    """
    requested = materialize(
        urls.select("url")
        .distinct()
        .withColumn("target", extracted_file_name(col("url")))
    )
    entries = staging.inventory(with_folders=True)
    files = entries.filter(~col("is_folder").eqNullSafe(True))
    pending = materialize(
        _find_pending_archives(
            requested, files, _read_journal(staging.spark, staging.folder)
        )
    )

    num_batches = (
        max(1, math.ceil(pending.count() / source.at_once)) if source.at_once else 1
    )
    statuses = []
    for batch_id in range(num_batches):
        batch = pending.filter(pmod(xxhash64("target"), lit(num_batches)) == batch_id)
        statuses.append(
            _stage_archives(
                batch,
                source,
                staging.inventory(with_folders=True) if batch_id else entries,
                staging.folder,
            )
        )

    was_extracted = col("status") == "extracted"
    return requested.join(union_all(statuses).drop("target"), "url", "left").select(
        "url",
        "target",
        coalesce("status", lit("skipped")).alias("status"),
        when(was_extracted, col("member_count")).otherwise(0).alias("member_count"),
        when(was_extracted, col("unpacked_bytes"))
        .otherwise(0)
        .alias("extracted_bytes"),
    )


def place_drafts(moves: DataFrame, folder: Folder) -> None:
    """Move each row's temp file (`draft`) to its final `path`."""

    def move_file(draft: str, path: str) -> Iterator[tuple]:
        folder.move(draft, path)
        yield (path,)

    repartitioned = moves.select("draft", "path").repartition(
        get_parallelism(moves.sparkSession), "path"
    )
    flat_map(repartitioned, move_file, "path string").write.format("noop").mode(
        "overwrite"
    ).save()


def _stage_archives(
    pending: DataFrame, source: ArchiveSource, entries: DataFrame, location: str
) -> DataFrame:
    spark = pending.sparkSession
    folder = Folder(paths.qualify_path(spark, location))
    with draft_folder(spark, location) as temp_dir:
        statuses = materialize(
            _resolve_archive_statuses(
                pending,
                unpack_to_temp_files(
                    source.fetch(pending.select("url")), folder, temp_dir
                ),
            )
        )
        extracted = statuses.filter(col("status") == "extracted")
        members = extracted.select(
            "url", "target", explode_outer("members").alias("path", "draft")
        )
        members = materialize(
            _with_writable_paths(
                members, entries.dropna(subset="is_folder"), folder.scheme
            )
        )

        existing_files = entries.select(
            "path", col("modified_ns").alias("displaced_ns")
        ).dropna()
        members.drop("draft").join(existing_files, "path", "left").write.mode(
            "append"
        ).parquet(_journal_path(location))
        place_drafts(
            members.join(
                _resolve_path_owners(_read_journal(spark, location)), ["path", "url"]
            ),
            folder,
        )
    return statuses


def _with_writable_paths(
    members: DataFrame, entries: DataFrame, scheme: str
) -> DataFrame:
    """Use a fallback name for members whose path is too long, reserved, nested under a file, or an existing folder."""
    path, parts = col("path"), split("path", "/")
    files = (
        entries.filter(~col("is_folder"))
        .select("path")
        .union(members.select("path"))
        .toDF("above")
    )
    depths = sequence(lit(1), size(parts) - 1)
    ancestors = transform(
        depths, lambda depth: array_join(F.slice(parts, 1, depth), "/")
    )
    too_long = (octet_length(path) > LONGEST_PATH) | exists(
        parts, lambda part: octet_length(part) > LONGEST_NAME
    )
    nested = members.filter(path.contains("/") & ~too_long).select(
        "path", explode(ancestors).alias("above")
    )
    conflicts = (
        nested.join(files, "above", "left_semi")
        .select("path")
        .union(entries.filter("is_folder").select("path"))
    )

    is_invalid = (
        too_long
        | (parts[0] == WORK_FOLDER)
        | path.contains(":") & lit(scheme in SCHEMES_WITHOUT_COLONS)
    )
    flagged = members.join(
        conflicts.distinct().withColumn("blocked", lit(True)), "path", "left"
    )
    writable_path = when(is_invalid | col("blocked"), _fallback_name(path)).otherwise(
        path
    )
    return flagged.withColumn("path", writable_path).drop("blocked")


def _fallback_name(path: Column) -> Column:
    """Build a short, unique name that keeps the path's suffix and top-level or nested status, as ingestion requires."""
    suffix = translate(right(substring_index(path, "/", -1), lit(50)), ":", "-")
    return concat(md5(path), when(path.contains("/"), "/").otherwise("-"), suffix)


def _find_pending_archives(
    requested: DataFrame, inventory: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return the requested archives that were never staged or were left incomplete by an earlier run."""
    known_targets = inventory.select(col("path").alias("target")).unionByName(
        journal.select("target").distinct()
    )
    claimed = _resolve_path_owners(journal).join(inventory, "path", "left")
    incomplete = claimed.filter(
        col("modified_ns").isNull() | (col("modified_ns") == col("displaced_ns"))
    )
    return requested.join(known_targets, "target", "left_anti").unionByName(
        requested.join(incomplete, "url", "left_semi")
    )


def _resolve_archive_statuses(
    pending: DataFrame, valid_archives: DataFrame
) -> DataFrame:
    """Mark the smallest valid URL per target as 'extracted', greater URLs as 'skipped' and all others as 'failed'."""
    candidates = materialize(pending.join(valid_archives, "url", "left"))
    chosen_urls = (
        candidates.filter(col("members").isNotNull())
        .groupBy("target")
        .agg(F.min("url").alias("chosen"))
    )
    url = col("url")
    status = (
        when(url == col("chosen"), "extracted")
        .when(url > col("chosen"), "skipped")
        .otherwise("failed")
    )
    return (
        lookup_join(candidates, chosen_urls, "target", "left")
        .withColumn("status", status)
        .drop("chosen")
    )


def _resolve_path_owners(journal: DataFrame) -> DataFrame:
    """Return the claim with the greatest URL for each path."""
    claims = journal.filter(col("path").isNotNull())
    return (
        claims.groupBy("path")
        .agg(F.max(struct("url", "displaced_ns")).alias("claim"))
        .select("path", "claim.*")
    )


def _read_journal(spark: SparkSession, folder: str) -> DataFrame:
    if paths.exists(spark, _journal_path(folder)):
        return spark.read.schema(CLAIM_SCHEMA).parquet(_journal_path(folder))
    return create_literal_df(spark, [], CLAIM_SCHEMA)


def _journal_path(folder: str) -> str:
    return f"{folder}/{WORK_FOLDER}/claims"

"""Read and write WARC archives with deduplicated payloads.

Only headers are shuffled to find duplicate payloads. The page with the largest id stores the payload in a response
record; the others become revisit records that refer to it. On read, revisits are joined back to their responses.
"""

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from casesift.execution import materialize
from casesift.frames import lookup_join
from casesift.llm.warc_format import RECORD_SCHEMA, format_record, parse_archive
from casesift.tasks import flat_map, ship_module_to_executors

# One task reads a whole archive, so this also bounds reader memory usage.
ARCHIVE_BYTES = 32 << 20
# Spark splits output files by row count, so records are written in size-capped bundles, this many per file.
BUNDLES_PER_ARCHIVE = 16


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    min_bytes: int = 0,
    date: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record with generated headers per (`page_id`, `url`, `html`) row to a new directory.

    Each part file is a gzipped archive with one member per record. Regardless of partition size, no file exceeds
    `archive_bytes` unless it contains a record larger than 1/16 of that. Payloads under `min_bytes` are never
    deduplicated. `date` is the record timestamp and defaults to the current time.

    A null html becomes an empty payload, a null url becomes `about:blank`, and a null id sorts first. Characters not
    allowed in headers are percent-encoded. Rows tied for the largest id all become responses, and each duplicate row
    gets its own record. Other columns are ignored. Empty input produces a directory with no records.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
    content_hash = struct(
        unhex(sha1(payload)).alias("sha1"), xxhash64(payload).alias("check")
    )
    page = struct("page_id", "url")
    captures_df = pages_df.select(
        page.alias("page"), content_hash.alias("content"), payload.alias("payload")
    )
    headers_df = materialize(
        captures_df.filter(length("payload") >= min_bytes).drop("payload")
    )
    records_df = lookup_join(
        captures_df, _find_revisits(headers_df), ["page", "content"], "left"
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        members = (format_record(*row, timestamp) for row in rows)
        for bundle in _bundle_members(members, archive_bytes // BUNDLES_PER_ARCHIVE):
            yield pa.record_batch({"line": [_strip_trailing_zero(bundle)]})

    lines_df = records_df.select("page", "payload", "original").mapInArrow(
        serialize_batches, "line binary"
    )
    writer = lines_df.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", BUNDLES_PER_ARCHIVE
    )
    writer.text(output_dir, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from all archives in a directory. Revisits have a null `payload`.

    Each file is read by one task and must be under 2 GB. A corrupt archive fails the read with an error naming it.
    """
    files_df = spark.read.format("binaryFile").load(input_dir)
    return flat_map(files_df.select("path", "content"), parse_archive, RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame, *inherited_columns: str) -> DataFrame:
    """Join revisits to responses on payload digest, copying `inherited_columns` and the page id as `refers_to`.

    Inherit `payload` to restore the full crawl, or columns derived from it to avoid moving payloads.
    If several responses share a digest, the one with the largest page id is used. Unmatched revisits get nulls.
    """
    records_df = materialize(records_df.drop("refers_to"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = records_df.filter(~is_revisit)
    revisits_df = records_df.filter(is_revisit).drop(*inherited_columns)

    referenced_df = lookup_join(
        responses_df,
        revisits_df.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
    )
    source = F.max(struct(col("page_id").alias("refers_to"), *inherited_columns)).alias(
        "source"
    )
    originals_df = (
        referenced_df.groupBy("payload_digest")
        .agg(source)
        .select("payload_digest", "source.*")
    )
    return responses_df.unionByName(
        lookup_join(revisits_df, originals_df, "payload_digest", "left"),
        allowMissingColumns=True,
    )


def _find_revisits(headers_df: DataFrame) -> DataFrame:
    """Return the pages that share a payload with a page of larger id, each with its `original` page."""
    groups_df = headers_df.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        headers_df, groups_df.filter("copies > 1").drop("copies"), "content"
    )
    return duplicates_df.filter(
        ~col("page.page_id").eqNullSafe(col("original.page_id"))
    ).distinct()


def _bundle_members(members: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate consecutive gzip members into bundles of up to `max_bytes`. A larger member gets its own bundle."""
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > max_bytes:
            yield bytes(bundle)
            bundle.clear()
        bundle += member
    if bundle:
        yield bytes(bundle)


def _strip_trailing_zero(bundle: bytes) -> bytes:
    """Strip a bundle's trailing zero byte, which Spark's text writer adds back as the line separator.

    That writer supports every file system and commits only complete tasks. A gzip member ends with the high byte of
    its length, which is zero below 16 MB; if the last member is larger, an empty member is appended first.
    """
    return (bundle if bundle.endswith(b"\0") else bundle + gzip.compress(b"", mtime=0))[
        :-1
    ]


ship_module_to_executors(__name__)

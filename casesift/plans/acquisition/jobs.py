"""Jobs that select, validate and extract the published archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, size, when

from casesift.execution import (
    new_scratch_path,
    releases_intermediates,
    repartition_if_small,
)
from casesift.frames import lookup_join
from casesift.functions.documents import non_null_entries
from casesift.functions.numbers import sum_or_zero
from casesift.functions.text import extracted_file_name
from casesift.operators.staging import (
    create_table_source,
    create_remote_source,
    unpack_archives,
)
from casesift.schemas import FILE_REPORT_ID_SCHEMA
from casesift.sources.archives import read_archives, read_members
from casesift.sources.download import DEFAULT_CONNECTIONS
from casesift.sources.manifests import parse_drug_event_entries, read_manifests
from casesift.sources.report_files import (
    REPORT_SUFFIX,
    StagingArea,
    is_report_file,
    parse_files,
    scan_reports,
    staging_folder,
)
from casesift.sources.tables import (
    audit_folder,
    read_table,
    write_audit_metrics,
    write_table,
)
from casesift.vocabulary import ARCHIVE_YEARS


def manifest_entries(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = ARCHIVE_YEARS
) -> DataFrame:
    """List the drug-event archives in all manifests and flag those matching the requested years.

    A year matches anywhere in the display name, even as a batch number. Entries are not deduplicated.
    """
    return parse_drug_event_entries(read_manifests(spark, data_dir), years)


def manifest_totals(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = ARCHIVE_YEARS
) -> DataFrame:
    """Estimate the download size from the manifests: the selected entry count and total compressed size in GB."""
    selected = manifest_entries(spark, data_dir, years=years).filter("selected")
    return selected.agg(
        count("*").alias("partition_count"),
        (sum_or_zero("size_mb") / 1024).alias("compressed_gb"),
    )


def pending_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    staging_dir: str | None = None,
    years: Sequence[int] = ARCHIVE_YEARS,
) -> DataFrame:
    """List the selected archives that have not been staged yet.

    `name_clashes` counts the other selected URLs that extract to the same file name; only one of them will be staged.
    """
    selected = (
        _read_selected_entries(spark, data_dir, years)
        .groupBy("url")
        .agg(F.max("size_mb").alias("size_mb"))
    )
    selected = selected.withColumn("target", extracted_file_name(col("url")))
    staging = StagingArea(spark, data_dir, staging_dir or staging_folder(data_dir))
    staged = staging.inventory().select(col("path").alias("target"))
    missing = (
        selected.groupBy("target")
        .agg((count("*") - 1).alias("name_clashes"))
        .join(staged, "target", "left_anti")
    )
    return lookup_join(selected, missing, "target").select(
        "url", "target", "size_mb", "name_clashes"
    )


@releases_intermediates
def stage_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    years: Sequence[int] = ARCHIVE_YEARS,
    download: bool = False,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Extract the unstaged archives for the requested years and return the status of each URL.

    Archive members are written as files to `staging_dir`, which defaults to `raw_files/` in the output directory.
    Archives are read from the `archives` table, or fetched from their URLs if `download` is set. A corrupt or missing
    archive is reported as 'failed' without failing the job, and a rerun or restart skips completed work. A member
    whose name is not valid in the staging directory is staged under a fallback name.
    """
    output_dir = output_dir or new_scratch_path(spark, "staging")
    staging = StagingArea(spark, data_dir, staging_dir or staging_folder(output_dir))
    source = (
        create_remote_source(connections)
        if download
        else create_table_source(read_table(spark, data_dir, "archives"))
    )
    statuses = unpack_archives(
        _read_selected_entries(spark, data_dir, years), source, staging
    )
    statuses = write_table(statuses, audit_folder(output_dir), "archive_status")
    metrics = {
        "selected_archives": manifest_totals(spark, data_dir, years=years),
        "archives_by_status": statuses.groupBy("status").count(),
        "staged_size": _summarize_staging_size(staging),
    }
    write_audit_metrics(spark, metrics, output_dir)
    return statuses


def staged_file_listing(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """List every staged file with its size and whether ingestion reads it, to find unexpected or oversized files."""
    files = StagingArea.open(spark, data_dir, staging_dir).inventory()
    return files.select(
        "path",
        "is_link",
        col("size").alias("size_bytes"),
        is_report_file(col("path")).alias("is_report_file"),
    )


def staged_folder_size(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Compute the size of the staging area recursively. Symbolic links are counted but excluded from the size."""
    return _summarize_staging_size(StagingArea.open(spark, data_dir, staging_dir))


def archive_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports directly from the ZIP archives without staging them. Corrupt archives and members are skipped."""
    members = read_members(
        repartition_if_small(read_archives(spark, data_dir)), REPORT_SUFFIX
    ).filter(col("content").isNotNull())
    return scan_reports(
        members.select("url", "member_name", "first_index", "content")
    ).select(
        "url",
        "member_name",
        "report_index",
        "safetyreportid",
        "receivedate",
        size(non_null_entries(col("patient.drug"))).alias("drug_entries"),
        size(non_null_entries(col("patient.reaction"))).alias("reaction_entries"),
    )


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archive and summarise its contents, so that corrupt archives can be downloaded again.

    An archive is 'corrupt' if it is incomplete or any member fails its checksum. For intact archives, `broken_members`
    counts the report files that are not complete UTF-8 JSON objects.
    """
    members = parse_files(
        read_members(
            repartition_if_small(read_archives(spark, data_dir)), REPORT_SUFFIX
        ),
        FILE_REPORT_ID_SCHEMA,
    )
    is_malformed = col("member_name").endswith(REPORT_SUFFIX) & col("results").isNull()
    members = members.withColumn(
        "status", when(col("intact"), "ok").otherwise("corrupt")
    )
    is_first_chunk = col("first_index") == 0
    return members.groupBy("url", "status", "archive_bytes").agg(
        count_if(is_first_chunk).alias("member_count"),
        sum_or_zero(when(is_first_chunk, col("member_bytes"))).alias("unpacked_bytes"),
        count_if(is_malformed).alias("broken_members"),
        sum_or_zero(array_size("results")).alias("report_count"),
    )


def _read_selected_entries(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    return manifest_entries(spark, data_dir, years=years).filter(
        col("selected") & col("url").isNotNull()
    )


def _summarize_staging_size(staging: StagingArea) -> DataFrame:
    is_link = col("is_link")
    total_bytes = sum_or_zero(when(~is_link, col("size")))
    return staging.inventory().agg(
        count_if(~is_link).alias("file_count"),
        total_bytes.alias("total_bytes"),
        (total_bytes / 1024**3).alias("total_gb"),
        count_if(is_link).alias("links_skipped"),
    )

"""Jobs that ingest staged report files into the five typed tables and keep the tables up to date."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    when,
)

from casesift.execution import (
    cached,
    run_concurrently,
    materialize,
    new_scratch_path,
    releases_intermediates,
)
from casesift.frames import count_rows_by, lookup_join, unpivot_records, union_with_tag
from casesift.functions.codes import is_usable_id
from casesift.functions.documents import array_or_empty, non_null_entries
from casesift.operators.flatten import (
    flatten_reports,
    normalize_filings,
    normalize_reports,
)
from casesift.operators.inventory import build_field_inventory
from casesift.operators.keys import require_primary_key
from casesift.operators.load import CheckedLines
from casesift.operators.merge import get_latest_deliveries, upsert_tables
from casesift.plans.acquisition.jobs import stage_archives
from casesift.plans.cohort.jobs import build_feature_matrix
from casesift.plans.quality.jobs import duplicate_case_groups
from casesift.schemas import (
    CASE_TABLE_SCHEMAS,
    CHILD_TABLES,
    FILE_REPORT_ID_SCHEMA,
    row_count_column,
)
from casesift.sources.download import DEFAULT_CONNECTIONS
from casesift.sources.relations import read_staged_lines, write_relations
from casesift.sources.report_files import (
    StagingArea,
    get_file_statuses,
    is_report_file,
    parse_files,
    scan_reports,
    staging_folder,
)
from casesift.sources.tables import (
    audit_folder,
    list_tables,
    publish_tables,
    read_case_tables,
    read_filings,
    read_table,
    register_case_tables,
    write_audit_metrics,
    require_distinct_output_dir,
    write_table,
    write_tables,
)
from casesift.vocabulary import ARCHIVE_YEARS

log = logging.getLogger(__name__)


def report_file_status(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Preview an ingestion: return each staged file's status and how many of its reports would be kept or dropped.

    A file is 'ignored' if excluded by name or directory, 'corrupt' if it is not a single complete JSON object, 'empty'
    if it has no report array, and otherwise 'ok'. A report is dropped if it has no usable id.
    """
    staging = StagingArea.open(spark, data_dir, staging_dir)
    ids = array_or_empty(col("results.safetyreportid"))
    valid_count = size(F.filter(ids, is_usable_id)).cast("long")
    parsed = parse_files(staging.report_files(), FILE_REPORT_ID_SCHEMA)
    agg_exprs = F.sum(valid_count).alias("kept_reports"), F.sum(
        size(ids) - valid_count
    ).alias("dropped_reports")
    report_counts = parsed.groupBy("path", "status").agg(*agg_exprs)
    status = when(
        is_report_file(col("path")), coalesce("status", lit("corrupt"))
    ).otherwise("ignored")
    return (
        staging.inventory()
        .select("path")
        .join(report_counts, "path", "left")
        .withColumn("status", status)
        .fillna(0)
    )


def report_file_scan(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Return the raw staged reports, one row per report, with drugs and reactions normalized to arrays."""
    return scan_reports(
        StagingArea.open(spark, data_dir, staging_dir).report_files()
    ).select(
        "path",
        "report_index",
        "safetyreportid",
        "receivedate",
        "patient.patientsex",
        "patient.patientonsetage",
        non_null_entries(col("patient.drug"))["medicinalproduct"].alias("drug_names"),
        non_null_entries(col("patient.reaction"))["reactionmeddrapt"].alias(
            "reaction_terms"
        ),
    )


def raw_field_inventory(
    spark: SparkSession, data_dir: str, *, staging_dir: str | None = None
) -> DataFrame:
    """Count every field and JSON type in the staged reports to find gaps in the declared schema.

    Array elements append '[]' to the path, so fields under a single object are counted separately from those in arrays.
    """
    return build_field_inventory(
        StagingArea.open(spark, data_dir, staging_dir).report_files()
    )


@releases_intermediates
def flatten_report_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Flatten the staged report files into five JSON Lines relations and return the written rows.

    Each file is parsed once for all five. Corrupt files are skipped and listed in the `file_status` audit table.
    A rerun overwrites the relations.
    """
    output_dir = output_dir or new_scratch_path(spark, "flattened")
    files = StagingArea.open(spark, data_dir, staging_dir).report_files()
    with cached(scan_reports(files, keep_barren=True)) as reports:
        written = write_relations(spark, flatten_reports(reports), output_dir)
        statuses = write_table(
            get_file_statuses(reports), audit_folder(output_dir), "file_status"
        )
    if corrupt_count := statuses.filter(col("status") == "corrupt").count():
        log.warning(
            "skipped %d broken report files; see file_status in %s",
            corrupt_count,
            audit_folder(output_dir),
        )
    return union_with_tag(written, "table_name")


@releases_intermediates
def load_typed_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the five text relations into typed Parquet tables with key validation, and return the written rows.

    Malformed lines and key violations go to the `quarantine` audit table with a reason; unparseable dates and ages
    become null. With `strict`, any rejected line or invalid date fails the job before it writes. A rerun overwrites
    the tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "tables")
    validated = CheckedLines.of(read_staged_lines(spark, data_dir))
    if strict:
        validated.require_flawless()
    write_args = [
        (df, output_dir, name) for name, df in validated.accepted_tables().items()
    ]
    write_args.insert(0, (validated.rejected(), audit_folder(output_dir), "quarantine"))
    quarantine, *written = run_concurrently(
        spark, lambda args: write_table(*args), write_args
    )
    write_audit_metrics(
        spark,
        {"rejections_by_reason": quarantine.groupBy("reason").count()},
        output_dir,
    )
    return union_with_tag(dict(zip(CASE_TABLE_SCHEMAS, written)), "table_name")


def reload_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five stored tables for SQL queries in this session and return a summary of each."""
    register_case_tables(spark, data_dir)

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count_distinct("report_id").alias("report_count"),
            lit(",".join(df.columns)).alias("column_names"),
        )

    table_names = [name for name in list_tables(spark) if name in CASE_TABLE_SCHEMAS]
    return union_with_tag(
        {name: summarize_table(spark.table(name)) for name in table_names}, "table_name"
    )


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "case_reports",
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the five stored tables as permanent tables in the session's catalog and return column summaries.

    The data is copied to `location`, or to the warehouse by default. Republishing overwrites only these five tables.
    Any session that shares the catalog can then pass 'catalog:<database>' to a job as `data_dir`.
    """
    publish_tables(
        spark, read_case_tables(spark, data_dir), database, location, buckets
    )

    def summarize_columns(name: str) -> DataFrame:
        df = spark.table(name)
        is_temporary = spark.catalog.getTable(name).isTemporary
        column_stats = [
            {
                "column_name": lit(column),
                "column_position": lit(position),
                "data_type": lit(data_type),
                "is_temporary": lit(is_temporary),
                "row_count": count("*"),
                "filled_count": count(column),
            }
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
        return df.agg(unpivot_records(*column_stats))

    return union_with_tag(
        {name: summarize_columns(f"{database}.{name}") for name in CASE_TABLE_SCHEMAS},
        "table_name",
    )


def rebuild_from_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    years: Sequence[int] = ARCHIVE_YEARS,
    download: bool = False,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Run the four pipeline stages from archives to feature matrix in one output directory, and return the matrix.

    The job is idempotent and can be rerun at any point: staging resumes where it stopped, and every later stage
    overwrites its own output.
    """
    output_dir = output_dir or new_scratch_path(spark, "rebuild")
    dir_kwargs = {
        "output_dir": output_dir,
        "staging_dir": staging_dir or staging_folder(output_dir),
    }
    stage_archives(
        spark,
        data_dir,
        years=years,
        download=download,
        connections=connections,
        **dir_kwargs,
    )
    flatten_report_files(spark, data_dir, **dir_kwargs)
    load_typed_tables(spark, output_dir, output_dir=output_dir)
    return build_feature_matrix(spark, output_dir, output_dir=output_dir)


@releases_intermediates
def merge_feed_into_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and revised reports into a copy of the stored tables, and return a per-report summary.

    A report's latest delivery replaces the report and all its child rows. The inputs are never modified, so an
    interrupted merge is safe to rerun. The merge is idempotent: applying the same feed to the result changes nothing.
    """
    output_dir = output_dir or new_scratch_path(spark, "merged")
    require_distinct_output_dir(spark, data_dir, output_dir)
    stored = read_case_tables(spark, data_dir)
    incoming = normalize_reports(
        materialize(get_latest_deliveries(read_table(spark, data_dir, "report_feed")))
    )
    merged = upsert_tables(stored, incoming)
    require_primary_key(merged["reports"], "report_id")
    written = write_tables(spark, merged, output_dir)
    upserted_ids = write_table(
        incoming["reports"].select("report_id"),
        audit_folder(output_dir),
        "delivered_reports",
    )

    child_tables = {row_count_column(name): written[name] for name in CHILD_TABLES}
    counts = count_rows_by(
        "report_id",
        {"stored": stored["reports"], "incoming": upserted_ids, **child_tables},
    )
    action = (
        when(col("incoming") == 0, "kept")
        .when(col("stored") == 0, "inserted")
        .otherwise("updated")
    )
    # Force a sort-merge join: both sides have one row per report, too many to broadcast however well they compress.
    summary = (
        written["reports"]
        .join(counts.hint("merge"), "report_id")
        .withColumn("action", action)
    )
    return summary.select(
        "report_id", "action", *CASE_TABLE_SCHEMAS["reports"].names[1:], *child_tables
    )


@releases_intermediates
def merge_case_filings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate filings from additional senders by case and merge them into a copy of the stored tables.

    A filing is 'id_taken' if its id already exists, 'retold' if `duplicate_case_groups` matches it to a stored report
    or an earlier filing, and otherwise 'inserted'. `report_id` identifies its canonical report in the new tables.
    Existing rows are never updated or deleted.
    """
    output_dir = output_dir or new_scratch_path(spark, "merged")
    require_distinct_output_dir(spark, data_dir, output_dir)
    stored = read_case_tables(spark, data_dir)
    filings = read_filings(spark, data_dir)
    stored_ids = stored["reports"].selectExpr("report_id", "report_id AS stored_id")

    groups = materialize(
        duplicate_case_groups(spark, data_dir).join(stored_ids, "report_id", "left")
    )
    canonical_ids = groups.groupBy("case_id").agg(
        coalesce(F.min("stored_id"), "case_id").alias("keeper")
    )
    duplicates = lookup_join(groups, canonical_ids, "case_id").filter(
        "report_id != keeper AND stored_id IS NULL"
    )
    joined = filings.join(stored_ids, "report_id", "left").join(
        duplicates.drop("stored_id"), "report_id", "left"
    )
    action = (
        when(isnotnull("stored_id"), "id_taken")
        .when(isnotnull("keeper"), "retold")
        .otherwise("inserted")
    )
    actions = joined.select(
        "filing_id",
        action.alias("action"),
        coalesce("keeper", "report_id").alias("report_id"),
    )
    actions = write_table(actions, audit_folder(output_dir), "filing_actions")

    inserts = normalize_filings(
        materialize(
            filings.join(
                actions.filter("action = 'inserted'"), "filing_id", "left_semi"
            )
        )
    )
    write_tables(
        spark,
        {name: df.unionByName(inserts[name]) for name, df in stored.items()},
        output_dir,
    )
    return actions

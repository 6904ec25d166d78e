"""Streaming jobs that ingest incoming reports, extract their features and score them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from casesift.execution import new_scratch_path, releases_intermediates
from casesift.frames import count_rows_by, union_with_tag
from casesift.functions.codes import has_severe_flag, indicator, is_usable_id
from casesift.functions.documents import non_null_entries
from casesift.operators.features import extract_report_features
from casesift.operators.flatten import (
    flatten_reports,
    filter_valid_ids,
    normalize_reports,
)
from casesift.operators.merge import from_latest_delivery
from casesift.plans.inputs import load_or_train_model
from casesift.schemas import CASE_TABLE_SCHEMAS, row_count_column
from casesift.sources.report_files import StagingArea, get_file_statuses, scan_reports
from casesift.streaming.sinks import (
    AppendTable,
    append_stream,
    fan_out_stream,
    upsert_stream,
)
from casesift.streaming.sources import (
    FILES_PER_BATCH,
    ReportFileStream,
    deduplicate_deliveries,
    stream_table,
)
from casesift.vocabulary import DEFAULT_SEED, WATCHLIST


@releases_intermediates
def stream_file_ingestion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Flatten incoming report files into five `file_relations` tables, exactly once per file across restarts.

    Both loose files and files in the `raw_files` table are ingested. If two share a path, the first to arrive is used,
    and the loose file wins ties. Every row keeps its source `path`, and malformed files are recorded in `file_status`.
    Returns each file's status and its row count in each table. Files must appear atomically, as staged files do; an
    empty file is skipped until it has content.
    """
    output_dir = output_dir or new_scratch_path(spark, "arrivals")
    source = ReportFileStream(
        StagingArea.open(spark, data_dir, staging_dir), output_dir, files_per_batch
    )

    def discover_files(tables: Mapping[str, AppendTable]) -> None:
        source.discover(tables["file_status"].read)

    def parse(batch_df: DataFrame) -> DataFrame:
        return scan_reports(source.read(batch_df), keep_barren=True)

    def split_batch(reports_df: DataFrame) -> dict[str, DataFrame]:
        return {
            **flatten_reports(reports_df, ["path"]),
            "file_status": get_file_statuses(reports_df),
        }

    tables = fan_out_stream(
        source.stream(),
        split_batch,
        output_dir,
        "file_relations",
        interval,
        parse,
        discover_files,
    )
    counts_df = count_rows_by(
        "path", {row_count_column(name): tables[name] for name in CASE_TABLE_SCHEMAS}
    )
    return tables["file_status"].join(counts_df, "path", "left").fillna(0)


def stream_normalize_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Normalize each incoming report into five typed `feed_tables`, and return all rows written so far.

    Rows include `delivery_id` because every revision of a report is retained. Deliveries without a valid id are
    written unchanged to `quarantine`.
    """
    deliveries_df = deduplicate_deliveries(
        stream_table(spark, data_dir, "report_feed", files_per_batch)
    )

    def split_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        invalid_df = batch_df.filter(~is_usable_id(col("safetyreportid")))
        return {
            **normalize_reports(batch_df, ["delivery_id"]),
            "quarantine": invalid_df,
        }

    tables = fan_out_stream(
        deliveries_df,
        split_batch,
        output_dir or new_scratch_path(spark, "arrivals"),
        "feed_tables",
        interval,
    )
    combined_df = union_with_tag(
        {name: tables[name] for name in CASE_TABLE_SCHEMAS}, "table_name"
    )
    return combined_df.select("delivery_id", *combined_df.drop("delivery_id").columns)


def stream_features_on_arrival(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    watchlist: Sequence[str] = WATCHLIST,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append a feature matrix row to `features` for each incoming delivery with valid demographics."""
    feed_df = stream_table(spark, data_dir, "report_feed", files_per_batch)
    features_df = (
        extract_report_features(feed_df, ["delivery_id", "arrived_at"], watchlist)
        .filter("eligible")
        .drop("eligible")
    )
    return append_stream(
        deduplicate_deliveries(features_df),
        output_dir or new_scratch_path(spark, "arrivals"),
        "features",
        interval,
    )


@releases_intermediates
def score_on_arrival(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming deliveries, flag high-risk ones for immediate review, and append the results to `scores`.

    Without `model_dir`, the first run trains a model on the stored tables and saves it for reuse on restart.
    """
    output_dir = output_dir or new_scratch_path(spark, "arrivals")
    feed_df = stream_table(spark, data_dir, "report_feed", files_per_batch)
    model = load_or_train_model(spark, data_dir, output_dir, model_dir, seed)
    scored_df = model.score_eligible(
        deduplicate_deliveries(extract_report_features(feed_df, ["delivery_id"])),
        ["delivery_id"],
    )
    flagged_df = scored_df.withColumn("flagged", col("prediction") == 1).drop(
        "prediction"
    )
    return append_stream(flagged_df, output_dir, "scores", interval)


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each report into `latest_reports`, handling out-of-order revisions.

    The latest version is determined by arrival time, not processing order.
    """
    deliveries_df = filter_valid_ids(
        stream_table(spark, data_dir, "report_feed", files_per_batch)
    ).select(
        col("safetyreportid").alias("report_id"),
        "delivery_id",
        "arrived_at",
        "serious",
        size(non_null_entries(col("patient.drug"))).alias("drug_entries"),
        indicator(has_severe_flag()).alias("severe_outcome"),
    )
    latest_df = (
        deduplicate_deliveries(deliveries_df)
        .groupBy("report_id")
        .agg(
            from_latest_delivery(*deliveries_df.drop("report_id").columns).alias(
                "current"
            ),
            count("*").alias("delivery_count"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .select("report_id", "current.*", "delivery_count", "first_arrived_at")
    )
    return upsert_stream(
        latest_df,
        output_dir or new_scratch_path(spark, "latest"),
        "latest_reports",
        ["report_id"],
        interval,
    )

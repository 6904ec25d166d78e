"""Streaming jobs that maintain small, up-to-date summaries of incoming reports and scores.

None of them uses a watermark, so late-arriving rows always count towards their own day or month. The aggregates grow
with the number of time periods, not with data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
)

from casesift.execution import cached, new_scratch_path, get_parallelism
from casesift.functions.casts import compact_date
from casesift.functions.codes import has_severe_flag, is_usable_id
from casesift.functions.dates import utc_date, utc_month
from casesift.functions.text import concat_names
from casesift.operators.features import get_severe_report_ids, find_watchlist_matches
from casesift.operators.flatten import filter_valid_ids
from casesift.operators.metrics import class_metric_columns, compute_confusion_counts
from casesift.operators.ranking import risk_sort_order, get_top_n
from casesift.sources.tables import read_table
from casesift.streaming.sinks import summarize_stream, upsert_stream
from casesift.streaming.sources import (
    FILES_PER_BATCH,
    deduplicate_deliveries,
    stream_scores,
    stream_table,
)
from casesift.vocabulary import QUEUE_LENGTH, WATCHLIST

# A report is delayed if it arrives more than this many days after it was first received.
DELAY_DAYS = 30
WINDOW_DAYS = 7


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `daily_intake`: total, rejected, severe, undated and delayed delivery counts per UTC day."""
    arrival_day = utc_date(col("arrived_at"))
    received_date = compact_date(col("receivedate"))
    has_valid_id = is_usable_id(col("safetyreportid"))
    conditions = {
        "rejected_count": ~has_valid_id,
        "severe_count": has_valid_id & has_severe_flag(),
        "undated_count": has_valid_id & received_date.isNull(),
        "delayed_count": has_valid_id
        & (datediff(arrival_day, received_date) > DELAY_DAYS),
    }
    feed_df = stream_table(spark, data_dir, "report_feed", files_per_batch).withColumns(
        {"arrival_day": arrival_day, **conditions}
    )
    deliveries_df = deduplicate_deliveries(
        feed_df.select("delivery_id", "arrival_day", *conditions)
    )
    counts_df = deliveries_df.groupBy("arrival_day").agg(
        count("*").alias("delivery_count"),
        *[count_if(name).alias(name) for name in conditions],
    )
    return upsert_stream(
        counts_df,
        output_dir or new_scratch_path(spark, "intake"),
        "daily_intake",
        ["arrival_day"],
        interval,
    )


def stream_watchlist_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    watchlist: Sequence[str] = WATCHLIST,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `watchlist_windows`: total and severe delivery counts per term, in 7-day windows sliding by UTC day."""
    feed_df = filter_valid_ids(
        stream_table(spark, data_dir, "report_feed", files_per_batch)
    )
    matches_df = find_watchlist_matches(
        feed_df, concat_names(col("patient.drug.medicinalproduct")), watchlist
    ).select(
        "delivery_id",
        "terms",
        utc_date(col("arrived_at")).alias("day"),
        has_severe_flag().alias("severe"),
    )
    # Build the windows from dates so they start at UTC midnight regardless of the session time zone.
    window_starts = array(*[date_sub("day", days) for days in range(WINDOW_DAYS)])
    keys = ["term", "window_start"]
    counts_df = (
        deduplicate_deliveries(matches_df)
        .withColumn("term", explode("terms"))
        .withColumn("window_start", explode(window_starts))
        .groupBy(keys)
        .agg(
            count("*").alias("delivery_count"), count_if("severe").alias("severe_count")
        )
    )
    return upsert_stream(
        counts_df,
        output_dir or new_scratch_path(spark, "watchlist"),
        "watchlist_windows",
        keys,
        interval,
    )


def stream_triage_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    length: int = QUEUE_LENGTH,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Publish the highest-risk reports so far to `queue` after every batch. Only a higher-risk report evicts one."""

    def get_top_reports(scores_df: DataFrame) -> DataFrame:
        return get_top_n(scores_df, risk_sort_order(), length, "queue_rank").select(
            "queue_rank", "report_id", "score", "scored_at"
        )

    scores_df = stream_scores(spark, data_dir, files_per_batch)
    return summarize_stream(
        scores_df,
        get_top_reports,
        get_top_reports,
        output_dir or new_scratch_path(spark, "triage"),
        "queue",
        interval,
    )


def stream_alert_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `alert_quality`: alert precision and recall per UTC month, measured against the stored outcomes.

    Outcomes are read once per run. The severe report ids are cached, partitioned and sorted by the join key.
    """
    severe_ids_df = get_severe_report_ids(
        read_table(spark, data_dir, "outcomes")
    ).repartition(get_parallelism(spark), "report_id")
    labels_df = severe_ids_df.sortWithinPartitions("report_id").withColumn(
        "label", lit(1)
    )

    def count_batch(scores_df: DataFrame) -> DataFrame:
        labeled_df = scores_df.join(labels_df, "report_id", "left").fillna(0, ["label"])
        return compute_confusion_counts(
            labeled_df.withColumn("month_start", utc_month(col("scored_at"))),
            ["month_start"],
        )

    def aggregate_metrics(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in counts_df.drop("month_start").columns
        ]
        metric_exprs = {
            name: class_metric_columns(1)[name] for name in ("precision", "recall")
        }
        return (
            counts_df.groupBy("month_start").agg(*sum_exprs).withColumns(metric_exprs)
        )

    scores_df = stream_scores(spark, data_dir, files_per_batch)
    output_dir = output_dir or new_scratch_path(spark, "alerts")
    with cached(labels_df):
        return summarize_stream(
            scores_df,
            count_batch,
            aggregate_metrics,
            output_dir,
            "alert_quality",
            interval,
        )

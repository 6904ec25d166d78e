"""Jobs that turn risk scores into review queues for safety staff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    lit,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
    year,
)

from casesift.execution import materialize, new_scratch_path, releases_intermediates
from casesift.frames import lookup_join
from casesift.functions.codes import has_severe_flag, is_suspect
from casesift.functions.dates import MICROS_PER_DAY, utc_date, utc_midnight, utc_month
from casesift.functions.documents import array_or_empty
from casesift.operators.features import with_severity
from casesift.operators.flatten import filter_valid_ids
from casesift.operators.queueing import ReviewDesk
from casesift.operators.ranking import risk_sort_order, get_top_n, get_top_n_per_group
from casesift.operators.summaries import estimate_percentiles
from casesift.sources.tables import (
    read_scores,
    read_table,
    read_tables,
    write_audit_metrics,
    write_table,
)
from casesift.vocabulary import QUEUE_LENGTH

CAPACITY_PERCENTAGES = (1, 2, 5, 10, 20)
CUTOFF_ACCURACY = 10_000

# Number of top scores to try per queue slot before falling back to joining all scores.
SHORTLIST_FACTOR = 10


def triage_queue(
    spark: SparkSession, data_dir: str, *, length: int = QUEUE_LENGTH
) -> DataFrame:
    """List the highest-risk stored reports first, with the suspect drugs and reactions needed to assess them."""
    reports, drugs, reactions = read_tables(
        spark, data_dir, "reports", "drugs", "reactions"
    )
    queue = _get_top_risk_reports(read_scores(spark, data_dir), reports, length)

    def collect_distinct_values(df: DataFrame, column: str) -> DataFrame:
        queued = df.join(broadcast(queue), "report_id", "left_semi")
        return queued.groupBy("report_id").agg(
            sort_array(collect_set(column)).alias(column)
        )

    suspect_drugs = collect_distinct_values(
        drugs.filter(is_suspect(col("role_cod"))), "drug_name"
    )
    enriched = queue.join(suspect_drugs, "report_id", "left").join(
        collect_distinct_values(reactions, "pt"), "report_id", "left"
    )
    return enriched.select(
        *queue.columns,
        array_or_empty(col("drug_name")).alias("suspect_drugs"),
        array_or_empty(col("pt")).alias("reaction_terms"),
    ).orderBy("queue_rank")


def monthly_triage_queues(
    spark: SparkSession, data_dir: str, *, length: int = 5
) -> DataFrame:
    """Return the highest-risk reports per reporter country and UTC scoring month, with each group's total size."""
    scored = read_scores(spark, data_dir).join(
        read_table(spark, data_dir, "reports"), "report_id"
    )
    scored = materialize(
        scored.select(
            utc_month(col("scored_at")).alias("month_start"),
            col("reporter_country").alias("country"),
            "report_id",
            "score",
        )
    )
    group_columns = ["month_start", "country"]
    # A struct join key is null-safe, so rows with a null country still match.
    join_key = struct(*group_columns).alias("group")
    group_sizes = (
        scored.groupBy(group_columns)
        .count()
        .select(join_key, col("count").alias("group_size"))
    )
    queues = get_top_n_per_group(
        scored, group_columns, risk_sort_order(), length, "queue_rank"
    ).select("*", join_key)
    return queues.join(group_sizes, "group").select(
        *group_columns, "queue_rank", "report_id", "score", "group_size"
    )


def approx_alert_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    capacities: Sequence[int] = CAPACITY_PERCENTAGES,
) -> DataFrame:
    """Estimate, for each UTC scoring year, the score cutoff that sends a given percentage of reports to review."""
    scores_by_year = read_scores(spark, data_dir).groupBy(
        year(utc_date(col("scored_at"))).alias("score_year")
    )
    return estimate_percentiles(
        scores_by_year,
        "score",
        [100 - capacity for capacity in capacities],
        CUTOFF_ACCURACY,
    ).select(
        "score_year",
        (100 - col("percentile")).alias("capacity_pct"),
        col("row_count").alias("report_count"),
        col("estimate").alias("cutoff"),
    )


@releases_intermediates
def triage_waiting_times(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    daily_capacity: int | None = None,
) -> DataFrame:
    """Compute how many days each scored report waits for review under risk-priority and FIFO ordering.

    Daily capacity defaults to just enough for the mean arrivals per UTC day; unused capacity does not carry over.
    Writes the `waiting_times` table. The mean waits of severe and non-severe reports go to the audit folder and log.
    """
    output_dir = output_dir or new_scratch_path(spark, "waiting")
    arrivals = read_scores(spark, data_dir).withColumn(
        "arrival_day", utc_date(col("scored_at"))
    )
    simulator = ReviewDesk.for_arrivals(arrivals, daily_capacity)
    sort_orders = {
        "risk_wait_days": ("score", "descending"),
        "arrival_wait_days": ("scored_at", "ascending"),
    }
    waiting_times = with_severity(
        arrivals.select("report_id", "arrival_day"),
        read_table(spark, data_dir, "outcomes"),
    )
    for name, sort_order in sort_orders.items():
        waits = simulator.waits(arrivals, [sort_order, ("report_id", "ascending")])
        waiting_times = waiting_times.join(
            waits.withColumnRenamed("wait_days", name), "report_id"
        )

    result = write_table(waiting_times, output_dir, "waiting_times")
    mean_waits = result.groupBy("severe_outcome").agg(
        *[avg(name).alias(f"mean_{name}") for name in sort_orders]
    )
    write_audit_metrics(spark, {"mean_waits": mean_waits}, output_dir)
    return result


def revision_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports revised from non-severe to severe, with the days from first non-severe version to upgrade.

    A stored report is the first version, timestamped at UTC midnight of its date; deliveries follow in arrival order.
    The first upgrade is the first severe version after the first non-severe one, so two aggregations find it without a sort.
    """
    reports, outcomes, feed = read_tables(
        spark, data_dir, "reports", "outcomes", "report_feed"
    )

    def build_version_key(
        from_feed: bool, timestamp: Column, delivery_id: Column
    ) -> Column:
        fields = (
            lit(from_feed).alias("from_feed"),
            timestamp.alias("time"),
            delivery_id.alias("delivery_id"),
        )
        return struct(*fields).alias("version")

    delivery_columns = build_version_key(
        True, col("arrived_at"), col("delivery_id")
    ), has_severe_flag().alias("severe")
    deliveries = filter_valid_ids(feed).select(
        col("safetyreportid").alias("report_id"), *delivery_columns
    )
    revised = with_severity(
        reports.join(deliveries.filter("severe"), "report_id", "left_semi"), outcomes
    )
    stored_version = build_version_key(
        False, utc_midnight(col("receive_date")), lit(None).cast("long")
    )
    versions = materialize(
        deliveries.union(
            revised.select("report_id", stored_version, col("severe_outcome") == 1)
        )
    )

    histories = versions.groupBy("report_id").agg(
        F.min(when(~col("severe"), col("version"))).alias("mild"),
        max_by("severe", "version").alias("still_severe"),
    )
    later_severe_versions = lookup_join(
        versions.filter("severe"), histories.dropna(), "report_id"
    ).filter("version > mild")
    upgrades = later_severe_versions.groupBy("report_id", "mild", "still_severe").agg(
        F.min("version").alias("upgrade")
    )
    return upgrades.select(
        "report_id",
        "upgrade.delivery_id",
        col("upgrade.time").alias("upgraded_at"),
        when(col("mild.from_feed"), "feed").otherwise("stored").alias("origin"),
        col("mild.time").alias("not_severe_since"),
        (
            (unix_micros("upgrade.time") - unix_micros("mild.time")) / MICROS_PER_DAY
        ).alias("days_to_upgrade"),
        "still_severe",
    )


def _get_top_risk_reports(
    scores: DataFrame, reports: DataFrame, length: int
) -> DataFrame:
    """Return the top-scoring stored reports. Nearly all scores match one, so a shortlist usually avoids joining them all."""
    shortlist = broadcast(
        scores.orderBy(*risk_sort_order()).limit(SHORTLIST_FACTOR * length)
    )
    for candidates in (shortlist, scores):
        ranked = get_top_n(
            candidates.join(reports, "report_id"),
            risk_sort_order(),
            length,
            "queue_rank",
        )
        queue = materialize(
            ranked.select(
                "queue_rank", "report_id", "score", "receive_date", "reporter_country"
            )
        )
        if queue.count() == length:
            break
    return queue

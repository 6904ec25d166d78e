"""Jobs that build and profile the feature matrix."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    when,
)

from casesift.execution import (
    bounded_tasks,
    materialize,
    new_scratch_path,
    releases_intermediates,
)
from casesift.functions.codes import (
    age_band,
    polypharmacy_band,
    encode_sex,
    indicator,
    is_severe,
)
from casesift.operators.features import (
    consolidate_patients,
    compute_drug_burden,
    extract_report_features,
)
from casesift.operators.merge import compare_versions, get_latest_by_key
from casesift.operators.summaries import (
    matrix_balance,
    summarize_numeric_features,
    compute_severity_rates,
    estimate_percentiles,
    compute_psi_by_period,
)
from casesift.plans.inputs import (
    read_design_matrix,
    read_feature_matrix,
    whole_feature_matrix,
)
from casesift.sources.tables import (
    is_complete,
    read_if_present,
    read_table,
    read_tables,
    write_audit_metrics,
    require_distinct_output_dir,
    scan_table,
    table_path,
    write_table,
)
from casesift.vocabulary import (
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    UNKNOWN_VALUE,
    WATCHLIST,
)

log = logging.getLogger(__name__)

MATRIX_TABLE = "model_features"
PERCENTILES = (5, 25, 50, 75, 95, 99)
PERCENTILE_ACCURACY = 2_000
REPORTER_CODES = ("1", "2", "3", "4", "5")


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    watchlist: Sequence[str] = WATCHLIST,
) -> DataFrame:
    """Export `model_features`: one row of risk features and the severity label per report with valid demographics.

    The matrix shape, numeric summaries and positive rates are logged and written to the audit directory. An empty
    matrix is not written, so that bad input cannot overwrite a previous valid export.
    """
    output_dir = output_dir or new_scratch_path(spark, "features")
    reports, patients, *_ = read_tables(
        spark, data_dir, "reports", "patients", "drugs", "outcomes"
    )
    if consolidate_patients(patients).join(reports, "report_id", "left_semi").isEmpty():
        log.warning(
            "no report in %s has usable demographics; nothing was written", data_dir
        )
        return read_feature_matrix(spark, data_dir, watchlist).limit(0)
    with whole_feature_matrix(spark, data_dir, watchlist) as matrix:
        exported = write_table(matrix, output_dir, MATRIX_TABLE)
    metrics = {
        "matrix_balance": matrix_balance(exported),
        "feature_summary": summarize_numeric_features(exported, NUMERIC_FEATURES),
    }
    write_audit_metrics(spark, metrics, output_dir)
    return exported


@releases_intermediates
def refresh_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    matrix_dir: str | None = None,
    output_dir: str | None = None,
    watchlist: Sequence[str] = WATCHLIST,
) -> DataFrame:
    """Upsert the report feed into a copy of the matrix in `matrix_dir` and return the changes since that export.

    The base export is built only if missing and is never modified. Each report's latest delivery is appended to the
    `applied_deliveries` table in the output directory, which defaults to `refreshed/` under `matrix_dir`. The output
    `model_features` table is the base export with those deliveries applied. The refresh is idempotent: the feed can
    arrive in batches, out of order or more than once, and an interrupted run is safe to retry. A report is deleted if
    its latest delivery has no valid demographics.
    """
    matrix_dir = matrix_dir or new_scratch_path(spark, "features")
    output_dir = output_dir or f"{matrix_dir}/refreshed"
    require_distinct_output_dir(spark, matrix_dir, output_dir)
    if not is_complete(spark, matrix_dir, MATRIX_TABLE):
        with whole_feature_matrix(spark, data_dir, watchlist) as matrix:
            write_table(matrix, matrix_dir, MATRIX_TABLE)
    exported = scan_table(spark, matrix_dir, MATRIX_TABLE)

    feed = read_table(spark, feed_dir or data_dir, "report_feed")
    incoming = extract_report_features(feed, ["delivery_id", "arrived_at"], watchlist)
    applied = read_if_present(spark, output_dir, "applied_deliveries", incoming.schema)
    latest = materialize(get_latest_by_key("report_id", incoming.union(applied)))
    new_deliveries = latest.join(applied, "delivery_id", "left_anti")
    new_deliveries.write.mode("append").parquet(
        table_path(output_dir, "applied_deliveries")
    )

    merged = exported.join(latest, "report_id", "left_anti").union(
        latest.filter("eligible").select(exported.columns)
    )
    refreshed = write_table(merged, output_dir, MATRIX_TABLE)
    return compare_versions(
        exported,
        refreshed,
        scan_table(spark, output_dir, "applied_deliveries", incoming.schema),
    )


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate patient rows to one plausible age and one sex per report, dropping reports with conflicting sexes."""
    return consolidate_patients(read_table(spark, data_dir, "patients"))


def drug_burden(
    spark: SparkSession, data_dir: str, *, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Compute the drug count, suspect entry count and watchlist exposure for each report."""
    drugs = read_table(spark, data_dir, "drugs")
    with bounded_tasks(drugs):
        return materialize(compute_drug_burden(drugs, watchlist))


def severe_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity label and distinct outcome count for every report, including those outside the cohort."""
    reports, outcomes = read_tables(spark, data_dir, "reports", "outcomes")
    labels = outcomes.groupBy("report_id").agg(
        F.max(indicator(is_severe(col("outcome_code")))).alias("severe_outcome"),
        count_distinct("outcome_code").alias("outcome_count"),
    )
    return reports.select("report_id").join(labels, "report_id", "left").fillna(0)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sample standard deviation and missing percentage of each numeric feature."""
    return summarize_numeric_features(
        read_feature_matrix(spark, data_dir), NUMERIC_FEATURES
    )


def feature_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matrix's shape and class balance, and whether it is large enough to export, chart and train on."""
    return matrix_balance(read_feature_matrix(spark, data_dir))


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix for analysis, dropping the country and adding a numeric sex column. Nulls are preserved."""
    leading_cols = ["report_id", "reporter_type"]
    matrix = read_feature_matrix(spark, data_dir).drop("reporter_country")
    other_cols = [name for name in matrix.columns if name not in leading_cols]
    return matrix.select(
        *leading_cols, *other_cols, encode_sex(col("patient_sex")).alias("is_male")
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven numeric model features, with unknown values encoded as -1, and the label."""
    return read_design_matrix(spark, data_dir)


def severity_by_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severity rates by age, polypharmacy, watchlist exposure and reporter, with subtotals labelled 'ALL'."""
    reporter = col("reporter_type")
    dimensions = {
        "age_band": age_band(col("patient_age")),
        "burden_band": polypharmacy_band(col("polypharmacy_count")),
        "high_risk": col("is_high_risk_drug").cast("string"),
        "reporter": when(reporter.isin(*REPORTER_CODES), reporter).otherwise("other"),
    }
    # The cube expands each input row 16 times, so pre-aggregate the reports to the 144 finest-grained groups.
    base_counts = compute_severity_rates(
        read_feature_matrix(spark, data_dir)
        .withColumns(dimensions)
        .groupBy(*dimensions)
    )
    totals = base_counts.cube(*dimensions).agg(
        *[F.sum(name).alias(name) for name in ("report_count", "severe_count")]
    )
    return totals.fillna("ALL").withColumn(
        "severe_rate", col("severe_count") / col("report_count")
    )


def yearly_cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in report volume, cohort coverage, feature means and severity by year received."""
    year = F.year("receive_date").cast("long").alias("report_year")
    volume = (
        read_table(spark, data_dir, "reports")
        .groupBy(year)
        .agg(count("*").alias("report_count"))
        .dropna()
    )
    cohort = materialize(
        read_feature_matrix(spark, data_dir)
        .groupBy("report_year")
        .agg(
            count("*").alias("cohort_count"),
            avg("patient_age").alias("mean_age"),
            avg("polypharmacy_count").alias("mean_polypharmacy"),
            avg("is_high_risk_drug").alias("high_risk_rate"),
            avg("severe_outcome").alias("severe_rate"),
        )
    )
    prior_year = cohort.select(col("report_year") + 1, "severe_rate").toDF(
        "report_year", "previous_severe_rate"
    )
    return (
        volume.join(cohort, "report_year", "left")
        .join(prior_year, "report_year", "left")
        .fillna({"cohort_count": 0})
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each model feature, to indicate when the model needs retraining.

    `stability_index` is the population stability index (PSI); 0.1 commonly indicates a shift and 0.25 a large one.
    Ages are binned by decade and other values are capped at 10. Each bin present in either year is smoothed by 0.5.
    """
    bins = [
        (floor(col(name) / 10) if name == "patient_age" else least(name, lit(10)))
        .cast("int")
        .alias(name)
        for name in MODEL_FEATURES
        if name != "report_year"
    ]
    dated_reports = read_design_matrix(spark, data_dir).filter(
        col("report_year") != UNKNOWN_VALUE
    )
    unpivoted = dated_reports.unpivot(
        col("report_year").cast("int").alias("report_year"), bins, "feature", "bin"
    )
    return compute_psi_by_period(unpivoted, "report_year", "feature", "bin")


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the skewed numeric features, separately for severe and non-severe reports."""
    numeric_cols = [col(name).cast("double").alias(name) for name in NUMERIC_FEATURES]
    unpivoted = read_feature_matrix(spark, data_dir).unpivot(
        "severe_outcome", numeric_cols, "feature", "value"
    )
    grouped = unpivoted.groupBy("feature", "severe_outcome")
    estimates = estimate_percentiles(grouped, "value", percentiles, PERCENTILE_ACCURACY)
    return estimates.select(
        "feature", "severe_outcome", "percentile", "row_count", "estimate"
    )

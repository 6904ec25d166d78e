"""Jobs that evaluate stored risk scores against the stored outcomes.

All scores from 0 to 1 are included. A scored report is labelled positive if it has a severe outcome, and predicted
positive (an alert) if its score is above 0.5.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, year

from casesift.execution import new_scratch_path, releases_intermediates
from casesift.functions.dates import utc_date
from casesift.operators import metrics
from casesift.operators.calibration import apply_calibration, fit_calibration
from casesift.operators.features import with_severity
from casesift.sources.tables import read_scores, read_table, write_table

RECALL_TARGETS = (50, 70, 80, 90, 95, 99)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve: one point per distinct score, plus the endpoint with no alerts.

    Severe outcomes are the minority class, so this curve is a stricter test of ranking quality than the ROC curve.
    """
    return metrics.compute_pr_curve(
        metrics.compute_threshold_metrics(_read_labelled_scores(spark, data_dir))
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision, the metric used for hyperparameter tuning."""
    ranking_metrics = metrics.compute_ranking_metrics(
        _read_labelled_scores(spark, data_dir)
    )
    return ranking_metrics.select("report_count", "positives", "average_precision")


def pr_area_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trapezoidal PR AUC, the baseline positive rate, and the relative lift over that baseline."""
    return metrics.compute_ranking_metrics(
        _read_labelled_scores(spark, data_dir)
    ).select("pr_auc", "baseline", "lift")


def roc_area_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and its standard error, to distinguish real performance changes from noise.

    Unlike average precision, ROC AUC does not depend on the positive rate, so it is comparable across periods.
    """
    return metrics.compute_roc_auc(
        metrics.compute_threshold_metrics(_read_labelled_scores(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and the macro and weighted averages."""
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(_read_labelled_scores(spark, data_dir))
    )


def metrics_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each year, reporter type and country to detect bias and drift."""
    reports = read_table(spark, data_dir, "reports").withColumn(
        "report_year", year("receive_date").cast("string")
    )
    scored = _read_labelled_scores(spark, data_dir).join(reports, "report_id")
    group_cols = ["dimension", "group_value"]
    unpivoted = scored.unpivot(
        ["score", "label"],
        ["report_year", "reporter_type", "reporter_country"],
        *group_cols
    )
    ranking_metrics = metrics.compute_ranking_metrics(unpivoted, group_cols)
    return ranking_metrics.select(
        *group_cols,
        "report_count",
        "positives",
        "baseline",
        "average_precision",
        "recall"
    )


def recall_thresholds(
    spark: SparkSession, data_dir: str, *, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest threshold that meets each target recall percentage, and its false positives."""
    return metrics.find_recall_thresholds(
        metrics.compute_threshold_metrics(_read_labelled_scores(spark, data_dir)),
        targets,
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare binned scores with observed positive rates to measure the calibration of class-balanced scores."""
    return metrics.compute_calibration(_read_labelled_scores(spark, data_dir), bins)


def review_workload_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gains table: the number of severe reports in each decile of the backlog, ranked by risk."""
    return metrics.compute_decile_gains(_read_labelled_scores(spark, data_dir))


def approx_average_precision(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.005
) -> DataFrame:
    """Estimate average precision without sorting the scores, with guaranteed bounds at most `tolerance` apart."""
    return metrics.estimate_average_precision(
        _read_labelled_scores(spark, data_dir), tolerance
    )


@releases_intermediates
def calibrate_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: str = "2025-01-01"
) -> DataFrame:
    """Fit a calibration on reports scored before the UTC date `cutoff`, and map every score to a probability.

    The mapping is isotonic: the closest non-decreasing fit to the outcomes. It is written to the `calibration` table
    and applied from there. Outcomes of later reports do not affect it.
    """
    subset = when(
        utc_date(col("scored_at")) < date.fromisoformat(cutoff), "fit"
    ).otherwise("later")
    scores = with_severity(
        read_scores(spark, data_dir), read_table(spark, data_dir, "outcomes"), "label"
    )
    labelled = scores.select("report_id", subset.alias("subset"), "label", "score")
    calibration = fit_calibration(labelled.filter(col("subset") == "fit"))
    output_dir = output_dir or new_scratch_path(spark, "calibration")
    calibrated = apply_calibration(
        labelled, write_table(calibration, output_dir, "calibration")
    )
    return write_table(calibrated, output_dir, "calibrated_scores")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_scores(spark, data_dir).select("report_id", "score")
    return with_severity(scores, read_table(spark, data_dir, "outcomes"), "label")

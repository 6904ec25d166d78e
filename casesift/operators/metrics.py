"""Exact precision and recall metrics that scale to any number of distinct scores.

Scored inputs have a `score` and a binary `label` (0 or 1). Rows with tied scores always cross a threshold together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from casesift.execution import materialize
from casesift.frames import unpivot_records, union_all
from casesift.functions.codes import is_alert
from casesift.functions.numbers import ceil_div, ratio_or_zero, sum_or_zero
from casesift.operators.ranking import risk_sort_order, with_running_totals

# Histogram bin counts to try in order for a bounded estimate; None means one bin per distinct score.
HISTOGRAM_RESOLUTIONS = (2**12, 2**24, None)
ROUNDING_TOLERANCE = 1e-9


def compute_threshold_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute alert counts, precision and recall per group, using each distinct score as a threshold.

    `reports` and `positives` count rows with exactly this score. `flagged` and `true_positives` count rows with at
    least this score, and their `_total` columns hold the group totals.
    """
    counts = scored.groupBy(*by, "score").agg(
        F.count("*").alias("reports"), F.sum("label").alias("positives")
    )
    return _threshold_metrics_from_counts(counts, by)


def compute_pr_curve(metrics: DataFrame) -> DataFrame:
    """Build the precision-recall curve from ungrouped `compute_threshold_metrics`, adding the zero-alert endpoint."""
    points = metrics.select(
        col("score").alias("threshold"),
        "flagged",
        "true_positives",
        "precision",
        "recall",
    )
    return points.union(
        metrics.sparkSession.sql("SELECT CAST(NULL AS DOUBLE), 0L, 0L, 1D, 0D")
    )


def summarize_threshold_metrics(
    metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `compute_threshold_metrics` into summary metrics per group.

    `average_precision` weights the precision at each threshold by its gain in recall. `pr_auc` differs because the
    trapezoidal rule averages precision with the previous threshold. Neither equals MLlib's `areaUnderPR`. `recall`
    is measured at the standard alert threshold.
    """
    positives = col("positives")
    # Derive the previous threshold's precision by subtracting this row's counts, avoiding a cross-partition window.
    previous_precision = try_divide(
        col("true_positives") - positives, col("flagged") - col("reports")
    )
    mean_precision = (col("precision") + coalesce(previous_precision, lit(1.0))) / 2

    def mean_over_positives(value: Column) -> Column:
        return ratio_or_zero(F.sum(positives * value), F.sum(positives))

    summary = metrics.groupBy(*by).agg(
        sum_or_zero("reports").alias("report_count"),
        sum_or_zero(positives).alias("positives"),
        try_divide(F.sum(positives), F.sum("reports")).alias("baseline"),
        mean_over_positives(col("precision")).alias("average_precision"),
        mean_over_positives(mean_precision).alias("pr_auc"),
        mean_over_positives(is_alert(col("score")).cast("int")).alias("recall"),
    )
    return summary.withColumn("lift", try_divide("pr_auc", "baseline") - 1)


def compute_ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `summarize_threshold_metrics` summary directly from scored rows."""
    return summarize_threshold_metrics(compute_threshold_metrics(scored, by), by)


def compute_ranking_metrics_from_counts(
    label_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like `compute_ranking_metrics`, for scored rows with `negatives` and `positives` counts instead of a label."""
    reports = F.sum(col("negatives") + col("positives"))
    counts = label_counts.groupBy(*by, "score").agg(
        reports.alias("reports"), F.sum("positives").alias("positives")
    )
    return summarize_threshold_metrics(_threshold_metrics_from_counts(counts, by), by)


def compute_roc_auc(metrics: DataFrame) -> DataFrame:
    """Compute ROC AUC and its DeLong standard error from ungrouped `compute_threshold_metrics` output.

    AUC is the probability that a positive outscores a negative, with ties counting half. No pairwise join is needed:
    the cumulative counts give the fraction of the other class that each score ranks correctly against. AUC is null
    unless both classes are present, and the standard error is null unless each has at least two rows.
    """
    positives = col("positives")
    negatives = col("reports") - col("positives")
    true_positives = col("true_positives")
    total_positives = col("true_positives_total")
    false_positives = col("flagged") - true_positives
    total_negatives = col("flagged_total") - total_positives
    negatives_below = try_divide(
        total_negatives - false_positives + negatives / 2, total_negatives
    )
    positives_above = try_divide(true_positives - positives / 2, total_positives)

    def weighted_mean(value: Column, count: Column) -> Column:
        return try_divide(F.sum(count * value), F.sum(count))

    def variance_of_mean(value: Column, count: Column) -> Column:
        return try_divide(
            F.abs(weighted_mean(value**2, count) - weighted_mean(value, count) ** 2),
            F.sum(count) - 1,
        )

    variance = variance_of_mean(negatives_below, positives) + variance_of_mean(
        positives_above, negatives
    )
    return metrics.agg(
        sum_or_zero("reports").alias("report_count"),
        sum_or_zero(positives).alias("positives"),
        weighted_mean(negatives_below, positives).alias("roc_auc"),
        sqrt(variance).alias("standard_error"),
    )


def find_recall_thresholds(
    metrics: DataFrame, target_recall_pcts: Sequence[int]
) -> DataFrame:
    """Find the highest `compute_threshold_metrics` threshold reaching each target recall, using integer arithmetic."""
    true_positives = col("true_positives")
    total = col("true_positives_total")
    previous_true_positives = true_positives - col("positives")
    reached_targets = F.filter(
        lit(list(target_recall_pcts)),
        lambda target: (previous_true_positives * 100 < target * total)
        & (target * total <= true_positives * 100),
    )
    return metrics.select(
        explode(reached_targets).alias("target_recall_pct"),
        col("score").alias("threshold"),
        "flagged",
        (col("flagged") - true_positives).alias("false_alarms"),
        "precision",
        "recall",
    )


def compute_confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `report_count`, `positives`, `alerts` and `true_alerts` per group. All are additive across batches."""
    positive = col("label") == 1
    alert = is_alert(col("score"))
    return scored.groupBy(*by).agg(
        F.count("*").alias("report_count"),
        count_if(positive).alias("positives"),
        count_if(alert).alias("alerts"),
        count_if(positive & alert).alias("true_alerts"),
    )


def class_metric_columns(label: int) -> dict[str, Column]:
    """Return one class's `precision`, `recall`, `f1` and `support` expressions over `compute_confusion_counts`."""
    correct = col("true_alerts")
    predicted = col("alerts")
    support = col("positives")
    if label == 0:
        total = col("report_count")
        correct = total - predicted - support + correct
        predicted = total - predicted
        support = total - support
    return {
        "precision": ratio_or_zero(correct, predicted),
        "recall": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
        "support": support,
    }


def accuracy() -> Column:
    """Return the fraction of correct predictions as an expression over `compute_confusion_counts` output."""
    misclassified = col("alerts") + col("positives") - 2 * col("true_alerts")
    return ratio_or_zero(col("report_count") - misclassified, "report_count")


def build_classification_report(confusion: DataFrame) -> DataFrame:
    """Build per-class, accuracy, macro average and weighted average rows from ungrouped `compute_confusion_counts`."""
    total = col("report_count")
    null_metric = lit(None).cast("double")
    non_severe = class_metric_columns(0)
    severe = class_metric_columns(1)
    metrics = ("precision", "recall", "f1")
    weighted = {
        name: non_severe[name] * non_severe["support"]
        + severe[name] * severe["support"]
        for name in metrics
    }
    rows = {
        "0": non_severe,
        "1": severe,
        "accuracy": {
            "precision": null_metric,
            "recall": null_metric,
            "f1": accuracy(),
            "support": total,
        },
        "macro avg": {
            **{name: (non_severe[name] + severe[name]) / 2 for name in metrics},
            "support": total,
        },
        "weighted avg": {
            **{name: ratio_or_zero(weighted[name], total) for name in metrics},
            "support": total,
        },
    }
    return confusion.select(
        unpivot_records(*[{"row_name": lit(name), **row} for name, row in rows.items()])
    )


def compute_calibration(scored: DataFrame, num_bins: int) -> DataFrame:
    """Compute the mean score and observed severe rate per equal-width score bin. A score of 1 is in the last bin."""
    score_bin = least(floor(col("score") * num_bins), lit(num_bins - 1)).cast("int")
    return scored.groupBy(score_bin.alias("score_bin")).agg(
        F.count("*").alias("report_count"),
        F.sum("label").alias("positives"),
        avg("score").alias("mean_score"),
        avg("label").alias("severe_rate"),
    )


def compute_decile_gains(scored: DataFrame) -> DataFrame:
    """Compute cumulative gains per decile of the review queue. Here, score ties are broken by `report_id`."""
    queue = with_running_totals(
        scored, risk_sort_order(), {"reviewed": lit(1), "severe_found": col("label")}
    )
    deciles = sequence(lit(1), lit(10))
    row_deciles = F.filter(
        deciles,
        lambda decile: ceil_div(col("reviewed_total") * decile, 10) == col("reviewed"),
    )
    cutoffs = queue.select(
        explode(row_deciles).alias("decile"),
        "reviewed",
        "severe_found",
        "severe_found_total",
    )
    all_deciles = scored.sparkSession.range(1, numPartitions=1).select(
        explode(deciles).alias("decile")
    )
    reviewed = sum_or_zero("reviewed")
    severe_found = sum_or_zero("severe_found")
    return (
        union_all([cutoffs, all_deciles])
        .groupBy("decile")
        .agg(
            reviewed.alias("reviewed"),
            severe_found.alias("severe_found"),
            ratio_or_zero(severe_found, F.sum("severe_found_total")).alias("recall"),
            ratio_or_zero(severe_found, reviewed).alias("precision"),
        )
    )


def estimate_average_precision(scored: DataFrame, tolerance: float) -> DataFrame:
    """Estimate average precision from a score histogram, with guaranteed bounds at most `tolerance` apart.

    The histogram shuffles a few thousand bins per task, whereas the exact metric sorts every distinct score. If
    scores cluster in few bins and the bounds are too wide, a finer histogram is tried; the last one is exact.
    """
    for num_bins in HISTOGRAM_RESOLUTIONS:
        result = materialize(_compute_histogram_bounds(scored, num_bins))
        bounds = result.first()
        if bounds.upper_bound - bounds.lower_bound <= tolerance:
            break
    return result


def _compute_histogram_bounds(scored: DataFrame, num_bins: int | None) -> DataFrame:
    score_bin = floor(col("score") * num_bins) if num_bins else col("score")
    histogram = scored.groupBy(score_bin.alias("score_bin")).agg(
        F.count("*").alias("reports"),
        F.sum("label").alias("positives"),
        F.max("score").alias("score"),
        F.min("score").alias("least_score"),
    )
    reports = col("reports")
    positives = col("positives")

    def average_precision(positives_ahead: Column, negatives_ahead: Column) -> Column:
        """Compute average precision given the in-bin counts ranked at or above each positive, including itself."""
        tp = col("true_positives") - positives + positives_ahead
        flagged = col("flagged") - reports + positives_ahead + negatives_ahead
        tied_precision = when(
            col("score") == col("least_score"), col("true_positives") / col("flagged")
        )
        return ratio_or_zero(
            F.sum(positives * tied_precision.otherwise(try_divide(tp, flagged))),
            F.sum(positives),
        )

    return _with_cumulative_counts(histogram).agg(
        sum_or_zero(reports).alias("report_count"),
        sum_or_zero(positives).alias("positives"),
        average_precision((positives + 1) / 2, (reports - positives) / 2).alias(
            "estimate"
        ),
        (
            average_precision(lit(1), reports - positives) * (1 - ROUNDING_TOLERANCE)
        ).alias("lower_bound"),
        least(
            average_precision(positives, lit(0)) * (1 + ROUNDING_TOLERANCE), lit(1.0)
        ).alias("upper_bound"),
    )


def _threshold_metrics_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return _with_cumulative_counts(counts, by).withColumns(
        {
            "precision": col("true_positives") / col("flagged"),
            "recall": ratio_or_zero("true_positives", "true_positives_total"),
        }
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    measures = {"flagged": col("reports"), "true_positives": col("positives")}
    return with_running_totals(counts, [desc("score")], measures, by)

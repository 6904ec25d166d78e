"""Descriptive statistics. Each is one aggregation whose single row is reshaped into a small report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    least,
    lit,
    log,
    percentile_approx,
    std,
    try_divide,
)
from pyspark.sql.types import FractionalType

from casesift.frames import unpivot_records
from casesift.functions.codes import indicator
from casesift.functions.numbers import nan_to_null
from casesift.vocabulary import MIN_CHART_ROWS, MIN_TRAINING_ROWS


def summarize_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, sample standard deviation and missing percentage of each feature. NaN counts as missing."""
    stats = []
    for name in features:
        value = nan_to_null(col(name).cast("double"))
        missing_pct = avg(indicator(value.isNull())) * 100
        stats.append(
            {
                "feature": lit(name),
                "mean": avg(value),
                "std": std(value),
                "missing_pct": missing_pct,
            }
        )
    return df.agg(unpivot_records(*stats))


def matrix_balance(feature_matrix: DataFrame) -> DataFrame:
    """Report the matrix shape, severe and high-risk percentages, and size checks for export, charts and training."""
    row_count = F.count("*")
    return feature_matrix.agg(
        row_count.alias("row_count"),
        lit(len(feature_matrix.columns)).alias("column_count"),
        (avg("severe_outcome") * 100).alias("severe_pct"),
        (avg("is_high_risk_drug") * 100).alias("high_risk_pct"),
        (row_count > 0).alias("can_export"),
        (row_count > MIN_CHART_ROWS).alias("can_chart"),
        (row_count > MIN_TRAINING_ROWS).alias("can_train"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, missing values (null or NaN) and exact distinct count for each column."""
    stats = []
    for field in df.schema:
        value = (
            nan_to_null(col(field.name))
            if isinstance(field.dataType, FractionalType)
            else col(field.name)
        )
        missing_count = F.count("*") - F.count(value)
        stats.append(
            {
                "column_name": lit(field.name),
                "row_count": F.count("*"),
                "missing_count": missing_count,
                "missing_pct": try_divide(missing_count * 100, F.count("*")),
                "distinct_values": count_distinct(value),
            }
        )
    return df.agg(unpivot_records(*stats))


def compute_severity_rates(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Compute `report_count`, `severe_count`, `extra_aggs` and `severe_rate` per group. Expects one row per report."""
    report_count = F.count("*")
    severe_count = F.sum("severe_outcome")
    return grouped.agg(
        report_count.alias("report_count"),
        severe_count.alias("severe_count"),
        *extra_aggs,
        (severe_count / report_count).alias("severe_rate"),
    )


def estimate_percentiles(
    grouped: GroupedData, value_col: str, percentiles: Sequence[int], accuracy: int
) -> DataFrame:
    """Return one row per group and `percentile`, with the group's `row_count` and an observed value as `estimate`.

    The sketches merge across tasks, so a large group needs no more memory than a small one. The estimate's relative
    rank error is at most 1 / `accuracy`.
    """
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    )
    aggregated = grouped.agg(
        F.count("*").alias("row_count"), estimates.alias("estimates")
    )
    records = [
        {"percentile": lit(p), "estimate": col("estimates")[i]}
        for i, p in enumerate(percentiles)
    ]
    return aggregated.select("*", unpivot_records(*records)).drop("estimates")


def compute_psi_by_period(
    df: DataFrame, period: str, variable: str, value_bin: str
) -> DataFrame:
    """Compute each coarsely binned variable's population stability index between consecutively numbered periods."""
    counts = df.groupBy(period, variable, value_bin).count()
    # Emit each count twice: for its own period, and as the baseline for the next period.
    count = col("count")
    zero = lit(0).cast("long")
    records = unpivot_records(
        {period: col(period), "now": count, "before": zero},
        {period: col(period) + 1, "now": zero, "before": count},
    )
    grouped = counts.select(variable, value_bin, records).groupBy(
        period, variable, value_bin
    )
    paired = grouped.agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    def bin_fraction(count_col: str) -> Column:
        return (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(
            Window.partitionBy(period, variable)
        )

    psi_terms = paired.withColumn(
        "shift",
        (bin_fraction("now") - bin_fraction("before"))
        * log(bin_fraction("now") / bin_fraction("before")),
    )
    psi = psi_terms.groupBy(period, variable).agg(
        F.sum("now").alias("row_count"),
        F.sum("before").alias("previous_row_count"),
        F.sum("shift").alias("stability_index"),
    )
    return psi.filter(least("row_count", "previous_row_count") > 0)

"""Exact search for the best binary split of each feature over all of its distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, min_by, struct

from casesift.operators.ranking import with_running_totals

# Wide enough for 10^12 rows, narrow enough that products of three counts stay exact.
COUNT_TYPE = "decimal(12, 0)"


def find_best_splits(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Find each non-constant feature's `threshold` that minimizes the Gini impurity of `label` (lowest on ties)."""
    unpivoted = df.unpivot("label", list(features), "feature", "threshold")
    counts = unpivoted.groupBy("feature", "threshold").agg(
        F.count("*").alias("rows"), F.sum("label").alias("severe")
    )
    cumulative = with_running_totals(
        counts,
        ["threshold"],
        {"low": col("rows"), "low_severe": col("severe")},
        ["feature"],
    )

    low = col("low")
    low_severe = col("low_severe")
    high = col("low_total") - low
    high_severe = col("low_severe_total") - low_severe
    split = struct(
        "threshold",
        low.alias("low_rows"),
        high.alias("high_rows"),
        (low_severe / low).alias("low_severe_rate"),
        (high_severe / high).alias("high_severe_rate"),
    )
    sort_key = struct(*_impurity(low, low_severe, high, high_severe), "threshold")
    return (
        cumulative.filter(high > 0)
        .groupBy("feature")
        .agg(min_by(split, sort_key).alias("cut"))
        .select("feature", "cut.*")
    )


def _impurity(*counts: Column) -> list[Column]:
    """Return half the count-weighted Gini impurity as integer and fractional parts, since floats could miss ties."""
    low, low_severe, high, high_severe = (count.cast(COUNT_TYPE) for count in counts)

    def count_mixed_label_pairs(row_count: Column, severe_count: Column) -> Column:
        return (severe_count * (row_count - severe_count)).cast("decimal(24, 0)")

    numerator = (
        count_mixed_label_pairs(low, low_severe) * high
        + count_mixed_label_pairs(high, high_severe) * low
    )
    denominator = low * high
    return [
        call_function("div", numerator, denominator),
        numerator % denominator / denominator,
    ]

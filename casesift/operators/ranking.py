"""Running totals, ranks and top-N queries that never send a large group to a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from casesift.execution import create_literal_df, materialize

SortOrder = Sequence[Column | str]


def risk_sort_order() -> list[Column]:
    """Return the sort order for all review queues: descending score, with ties broken by report id as a string."""
    return [desc("score"), asc("report_id")]


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    slice_id: Column | None = None,
) -> DataFrame:
    """For each `name: value` in `measures`, add the running total as `name` and the group total as `name_total`.

    `order` must be unique within a group. Rows are range-partitioned into slices of similar size, regardless of
    group boundaries. Each slice is summed locally and then offset by the totals of the preceding slices.
    Slice boundaries are sampled by default. With few groups, the caller can instead pass a `slice_id` that
    increases evenly with the sort order.
    """
    if slice_id is None:
        df = df.repartitionByRange(*by, *order)
        slice_id = spark_partition_id()
    # Wrap the group keys in a struct to make the join below null-safe.
    sliced = df.withColumns(
        {"_group": struct(lit(0).alias("_all"), *by), "_slice": slice_id}
    )

    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = materialize(
        sliced.select(
            "*",
            *[
                F.sum(value).over(running_window).alias(name)
                for name, value in measures.items()
            ],
            *[
                F.sum(value).over(total_window).alias(f"{name}_total")
                for name, value in measures.items()
            ],
            (row_number().over(slice_window) == 1).alias("_opens_slice"),
        )
    )

    def add_offset(name: str) -> Column:
        return (col(name) + coalesce(f"_shift_{name}", lit(0))).alias(name)

    joined = local_sums.join(
        broadcast(_compute_slice_offsets(local_sums, list(measures))),
        ["_group", "_slice"],
        "left",
    )
    return joined.select(
        *df.columns,
        *map(add_offset, measures),
        *[add_offset(f"{name}_total") for name in measures],
    )


def _compute_slice_offsets(
    local_sums: DataFrame, measure_names: Sequence[str]
) -> DataFrame:
    """Compute the offsets that convert each slice's local sums into group-wide sums.

    Only groups that span multiple slices need offsets. Each range boundary splits at most one group, so the result
    scales with the number of partitions rather than the data size.
    """
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = []
    for name in measure_names:
        total = col(f"{name}_total")
        offsets.append(F.sum(total).over(preceding_window).alias(f"_shift_{name}"))
        offsets.append(
            (F.sum(total).over(group_window) - total).alias(f"_shift_{name}_total")
        )
    slices = local_sums.filter("_opens_slice").select(
        "_group", "_slice", *offsets, F.count("*").over(group_window).alias("_slices")
    )
    return slices.filter(col("_slices") > 1)


def with_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Add consecutive global row numbers, starting at 1."""
    return number_sorted_rows(
        df.repartitionByRange(*order).sortWithinPartitions(*order),
        spark_partition_id(),
        rank_col,
    )


def number_sorted_rows(df: DataFrame, slice_id: Column, rank_col: str) -> DataFrame:
    """Number rows from 1 in slice order. Each slice must be sorted and contiguous within a single partition.

    The rows are not shuffled again, and only the size and first position of each slice are collected.
    """
    indexed = materialize(
        df.withColumns({"_slice": slice_id, "_position": monotonically_increasing_id()})
    )
    slice_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_position"), F.count("*")).collect()
    )
    start_ranks = accumulate((size for *_, size in slice_stats), initial=1)
    offsets = [
        (key, start_rank - min_position)
        for (key, min_position, _), start_rank in zip(slice_stats, start_ranks)
    ]
    joined = indexed.join(
        broadcast(
            create_literal_df(df.sparkSession, offsets, "_slice long, _shift long")
        ),
        "_slice",
    )
    return joined.select(
        *df.columns, (col("_position") + col("_shift")).alias(rank_col)
    )


def get_top_n(df: DataFrame, order: SortOrder, count: int, rank_col: str) -> DataFrame:
    """Return the top `count` rows, ranked from 1. Each task emits only its local top `count`."""
    return (
        df.orderBy(*order)
        .limit(count)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `count` rows per map task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= count)

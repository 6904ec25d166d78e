"""Simulate report wait times in a priority queue with a fixed daily review capacity.

A report is never delayed by a lower-priority one, so reports are range-partitioned by descending priority. To compute
its remaining capacity, a partition only needs the daily arrival counts of the higher-priority partitions. Each
partition is then scheduled independently in its own task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    lead,
    sequence,
    spark_partition_id,
    unix_date,
)

from casesift.execution import materialize, get_parallelism
from casesift.tasks import ship_module_to_executors

ROWS_PER_SLICE = 1_000_000


@dataclass(frozen=True)
class ReviewDesk:
    """A queue that reviews `capacity` reports a day, with `reports` arriving over `days` days from `first_day`."""

    reports: int
    first_day: int
    days: int
    capacity: int

    @classmethod
    def for_arrivals(
        cls, arrivals: DataFrame, capacity: int | None = None
    ) -> "ReviewDesk":
        """Create a desk from rows with an `arrival_day`. Capacity defaults to mean daily arrivals, rounded up."""
        day = unix_date("arrival_day")
        report_count, first_day, last_day = (
            arrivals.agg(count("*"), F.min(day), F.max(day)).fillna(0).first()
        )
        num_days = last_day - first_day + 1
        return cls(
            report_count,
            first_day,
            num_days,
            capacity or max(1, math.ceil(report_count / num_days)),
        )

    def waits(self, arrivals: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
        """Return `report_id` and `wait_days`, prioritizing by `order`: (column, 'ascending' or 'descending') pairs."""
        num_slices = max(
            get_parallelism(arrivals.sparkSession),
            math.ceil(self.reports / ROWS_PER_SLICE),
        )
        sort_keys = [
            desc(name) if direction == "descending" else asc(name)
            for name, direction in order
        ]
        columns = dict.fromkeys(["report_id", *dict(order)])
        queue = arrivals.select(
            *columns, (unix_date("arrival_day") - self.first_day).alias("day")
        )
        sliced = materialize(
            queue.repartitionByRange(num_slices, *sort_keys).withColumn(
                "slice", spark_partition_id()
            )
        )

        # Forward-fill each day's running count through the next slice that has arrivals on that day.
        day_window = Window.partitionBy("day").orderBy("slice")
        daily_counts = (
            sliced.groupBy("day", "slice").count().filter(col("slice") < num_slices - 1)
        )
        spans = daily_counts.select(
            "day",
            F.sum("count").over(day_window),
            col("slice") + 1,
            lead("slice", 1, num_slices - 1).over(day_window),
        ).toDF("earlier_day", "arrived", "first", "last")
        higher_priority = spans.select(
            "earlier_day", "arrived", explode(sequence("first", "last")).alias("behind")
        )

        capacity = self.capacity
        horizon = self.days + math.ceil(self.reports / self.capacity) + 1

        def schedule_slice(
            reports: pa.Table, higher_priority_counts: pa.Table
        ) -> pa.Table:
            reports = reports.sort_by(list(order))
            remaining_capacity = _compute_remaining_capacity(
                capacity, horizon, higher_priority_counts
            )
            wait_days = pa.array(
                _schedule_reviews(remaining_capacity, reports["day"].to_pylist()),
                pa.int32(),
            )
            return pa.table({"report_id": reports["report_id"], "wait_days": wait_days})

        cogrouped = sliced.groupBy("slice").cogroup(higher_priority.groupBy("behind"))
        return cogrouped.applyInArrow(schedule_slice, "report_id string, wait_days int")


def _compute_remaining_capacity(
    capacity: int, horizon: int, higher_priority_counts: pa.Table
) -> list[int]:
    """Return the daily capacity left after scheduling higher-priority arrivals as early as possible."""
    surplus = np.full(horizon, capacity)
    surplus[higher_priority_counts["earlier_day"].to_numpy()] -= higher_priority_counts[
        "arrived"
    ].to_numpy()
    # Capacity is unused exactly when its cumulative surplus over arrivals reaches a new maximum.
    return np.diff(np.maximum.accumulate(np.append(0, surplus.cumsum()))).tolist()


def _schedule_reviews(
    remaining_capacity: list[int], arrival_days: list[int]
) -> list[int]:
    """Assign each report, in order, to the first day with capacity on or after its arrival; return the wait days."""
    next_open_day = [
        day if slots else day + 1 for day, slots in enumerate(remaining_capacity)
    ]
    wait_days = []
    for arrival_day in arrival_days:
        day = arrival_day
        while next_open_day[day] != day:
            next_open_day[day] = next_open_day[next_open_day[day]]
            day = next_open_day[day]
        remaining_capacity[day] -= 1
        next_open_day[day] += not remaining_capacity[day]
        wait_days.append(day - arrival_day)
    return wait_days


ship_module_to_executors(__name__)

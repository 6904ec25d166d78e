"""Exact, reproducible stratified splits and folds.

`DataFrame.sampleBy` only meets its fractions on average, and its sample depends on the partitioning. Here each class
is sorted by a seeded hash of the report id and split at exact positions, so assignments depend only on the rows and
the seed, and are deterministic across task retries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from casesift.execution import get_parallelism
from casesift.operators.ranking import number_sorted_rows
from casesift.vocabulary import DEFAULT_SEED

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 3


@dataclass(frozen=True)
class TrainTestSplit:
    """Rows with their `subset` ('train' or 'test') and `fold` (null for test rows), and the class sizes.

    `cohort` is a fingerprint of all ids and labels. Together with the `seed` it determines the split.
    """

    rows: DataFrame
    class_rows: dict[int, int]
    test_quotas: dict[int, int]
    seed: int
    cohort: str

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("subset") == "test")

    @property
    def row_count(self) -> int:
        return sum(self.class_rows.values())

    @property
    def test_count(self) -> int:
        return sum(self.test_quotas.values())


def count_by_label(df: DataFrame) -> dict[int, int]:
    """Count rows per label (0 or 1), omitting labels that do not occur."""
    return dict(df.groupBy("label").count().collect())


def allocate_test_counts(
    class_counts: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ceil(test_fraction * N) test rows across classes by largest remainder; ties go to the lower label."""
    total = sum(class_counts.values())
    test_size = math.ceil(total * test_fraction)
    test_counts = {
        label: test_size * count // total for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts,
        key=lambda label: (-(test_size * class_counts[label] % total), label),
    )
    for label in labels_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def compute_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute balanced class weights, so that each class contributes half of the total weight."""
    total = sum(class_counts.values())
    return {
        label: total / (2 * count) for label, count in class_counts.items() if count
    }


def lookup_by_label(values: Mapping[int, float]) -> Column:
    """Map each row's label (0 or 1) to its entry in `values`, defaulting to 0."""
    return when(col("label") == 1, values.get(1, 0)).otherwise(values.get(0, 0))


def split_rows(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> TrainTestSplit:
    """Hold out `test_fraction` and assign the rest to folds. Rows need a unique `report_id` and a `label` of 0 or 1."""
    id_hash = xxhash64(lit(seed).cast("long"), "report_id")
    # The hash is uniform, so its high bits split the sort order into even slices without a sampling pass.
    # Prefixing them with the label gives a single key that resolves nearly every sort comparison.
    sort_prefix = shiftleft(col("label").cast("long"), 32) + shiftright(id_hash, 32)
    slice_id = shiftright(
        sort_prefix, 32 - (4 * get_parallelism(df.sparkSession)).bit_length()
    )
    ordered = df.repartition(slice_id).sortWithinPartitions(
        sort_prefix, id_hash, "report_id"
    )
    ranked = number_sorted_rows(ordered, slice_id, "place")

    class_stats = sorted(
        ranked.groupBy("label")
        .agg(F.count("*"), bit_xor(xxhash64("report_id")))
        .collect()
    )
    class_counts = {label: count for label, count, _ in class_stats}
    cohort = " ".join(
        f"{label}:{count}:{checksum:x}" for label, count, checksum in class_stats
    )
    test_counts = allocate_test_counts(class_counts, test_fraction)
    train_rank = (
        col("place")
        - lookup_by_label({1: class_counts.get(0, 0)})
        - lookup_by_label(test_counts)
    )
    subset = when(train_rank > 0, "train").otherwise("test")
    fold = when(train_rank > 0, (train_rank - 1) % num_folds).cast("int")
    assigned = ranked.select(*df.columns, subset.alias("subset"), fold.alias("fold"))
    return TrainTestSplit(assigned, class_counts, test_counts, seed, cohort)

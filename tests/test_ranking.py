import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from casesift.execution import create_literal_df
from casesift.operators.cuts import find_best_splits
from casesift.operators.ranking import with_running_totals, with_rank
from casesift.operators.sampling import allocate_test_counts, split_rows
from casesift.plans.modeling.training import stratified_folds, stratified_split
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir


def test_running_totals_span_partitions_for_skewed_small_and_null_groups(
    spark, cluster_plans
):
    rng = random.Random(3)
    groups = ["hot"] * 300 + [None] * 150 + [f"g{i % 40}" for i in range(100)]
    rows = [
        (group, position, rng.randrange(5)) for position, group in enumerate(groups)
    ]
    totals, expected = Counter(), []
    for group, position, value in reversed(rows):
        totals[group] += value
        expected.append((group, position, value, totals[group]))

    df = create_literal_df(spark, rows, "name string, place int, value int")
    totals_df = with_running_totals(
        df, [desc("place")], {"so_far": col("value")}, ["name"]
    )
    assert_rows_equal(totals_df, [(*row, totals[row[0]]) for row in expected])


def test_ranks_and_splits_are_stable_across_task_retries(spark, cluster_plans):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("executor lost")

    df = make_labelled_df(spark, 200)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert collect_sorted_rows(split_rows(flaky_df).rows) == collect_sorted_rows(
        split_rows(df).rows
    )
    ranked_df = with_rank(flaky_df, ["report_id"], "rank").select("rank", "report_id")
    assert_rows_equal(ranked_df, enumerate(sorted(map(str, range(200))), 1))


def make_labelled_df(spark, row_count):
    return spark.range(row_count).selectExpr(
        "string(id) AS report_id", "int(id % 3 = 0) AS label"
    )


@settings(derandomize=True, database=None)
@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_allocation_fills_test_set_in_proportion_to_class_sizes(negatives, positives):
    test_counts = allocate_test_counts({0: negatives, 1: positives})
    test_size = math.ceil(Fraction(negatives + positives, 5))
    assert sum(test_counts.values()) == test_size
    assert abs(
        test_counts[1] - Fraction(test_size * positives, negatives + positives)
    ) <= Fraction(1, 2)


@pytest.mark.parametrize(
    "class_rows, quotas",
    [
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 2, 1: 3}, {0: 0, 1: 1}),
        ({1: 6}, {1: 2}),
        ({}, {}),
    ],
)
def test_allocation_uses_largest_remainder_and_prefers_label_zero_on_ties(
    class_rows, quotas
):
    assert allocate_test_counts(class_rows) == quotas


def test_split_depends_on_seed_but_not_partitioning(spark, settings):
    df = make_labelled_df(spark, 1003)
    expected = collect_sorted_rows(split_rows(df).rows)
    with settings({"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_sorted_rows(
                split_rows(df.orderBy(desc("report_id")).repartition(3)).rows
            )
            == expected
        )
    assert collect_sorted_rows(split_rows(df, seed=7).rows) != expected


def test_stratified_split_and_folds_are_exact_and_unbiased(spark):
    split = (
        stratified_split(spark, sample_dir("sf0.01"))
        .toPandas()
        .sort_values("report_id", ignore_index=True)
    )
    folds = (
        stratified_folds(spark, sample_dir("sf0.01"))
        .toPandas()
        .sort_values("report_id", ignore_index=True)
    )
    is_test = split.subset == "test"

    assert split[is_test].label.value_counts().to_dict() == allocate_test_counts(
        split.label.value_counts().to_dict()
    )
    assert (folds.fold.isna() == is_test).all()
    for _, sizes in folds.groupby(["label", "fold"]).size().groupby("label"):
        assert len(sizes) == 3 and sizes.max() - sizes.min() <= 1
    assert (
        is_test.groupby(split.index * 5 // len(split)).mean().between(0.17, 0.23).all()
    )


def test_best_splits_break_ties_by_lowest_threshold_and_skip_constant_features(spark):
    rows = [(float(x), 1.0, label) for x, label in enumerate([1, 0, 0, 1])]
    df = create_literal_df(spark, rows, "x double, c double, label int")
    assert_rows_equal(find_best_splits(df, ["x", "c"]), [("x", 0.0, 1, 3, 1.0, 1 / 3)])

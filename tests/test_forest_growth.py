"""Tests for trees grown from aggregated feature profiles against a row-level reference. Reports are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from casesift.models import forest, growth, search, voting
from casesift.models.forest import ForestParams, SeverityModel, fit_forest, training_set
from casesift.models.trees import LEAF, SplitRules, grow_subtree
from casesift.operators.sampling import split_rows
from casesift.vocabulary import MODEL_FEATURES
from tests.support import (
    assert_rows_equal,
    reference_average_precision,
    collect_sorted_rows,
)

FOREST_SETTING = ForestParams(trees=4, max_depth=6, min_leaf_rows=2)


def make_design_matrix(ids_df, feature_cols, is_severe):
    features = [
        col.cast("double").alias(name)
        for name, col in zip(MODEL_FEATURES, feature_cols)
    ]
    return ids_df.select(
        F.col("id").cast("string").alias("report_id"),
        *features,
        is_severe.cast("int").alias("label"),
    )


@pytest.fixture
def design(spark):
    *feature_cols, noise = [
        pmod(xxhash64("id", lit(salt)), lit(10)) for salt in range(8)
    ]
    return make_design_matrix(
        spark.range(4000, numPartitions=2), feature_cols, sum(feature_cols) + noise > 38
    )


def build_reference_subtree(rules, node_id, bins, labels):
    """Return the subtree's nodes from `node_id` down, using exhaustive split search on one row per sampled report."""
    weights = np.take(rules.class_weights, labels)

    def impurity(mask):
        return (
            2
            * weights[mask & (labels == 0)].sum()
            * weights[mask & (labels == 1)].sum()
            / weights[mask].sum()
        )

    positive_rate = weights[labels == 1].sum() / weights.sum()
    gains = {
        (feature, threshold): round(
            impurity(left | ~left) - impurity(left) - impurity(~left), 9
        )
        for feature in rules.offered(0, np.array([node_id]))[0]
        for threshold in np.unique(bins[feature])
        if rules.min_leaf_rows
        <= (left := bins[feature] <= threshold).sum()
        <= len(labels) - rules.min_leaf_rows
    }
    leaf = [(node_id, LEAF, None, positive_rate)]
    if node_id >= 2 ** rules.max_depth or max(gains.values(), default=0) <= 0:
        return leaf
    feature, threshold = max(gains, key=gains.get)
    children = enumerate(
        [bins[feature] <= threshold, bins[feature] > threshold], 2 * node_id
    )
    descendants = [
        node
        for child_id, mask in children
        for node in build_reference_subtree(
            rules, child_id, bins[:, mask], labels[mask]
        )
    ]
    return (
        leaf
        if len({node[-1] > 0.5 for node in descendants}) == 1
        else [(node_id, feature, threshold, positive_rate), *descendants]
    )


@pytest.mark.parametrize("seed", range(4))
def test_tree_from_aggregated_profiles_matches_row_level_reference(seed):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 12, (3, 400), np.uint8)
    counts = rng.multinomial(rng.integers(1, 6, 400), [0.67, 0.33]).T
    rules = SplitRules(seed, 6, 10, np.array([[0, 1], [0, 2], [1, 2]]), (0.75, 1.5))
    nodes = [
        (node_id, feature, None if feature == LEAF else threshold, positive_rate)
        for node_id, feature, threshold, positive_rate, _ in grow_subtree(
            rules, 0, 1, bins, counts.astype(float)
        ).tolist()
    ]
    expanded_bins = np.hstack(
        [bins.repeat(class_counts, axis=1) for class_counts in counts]
    )
    assert len(nodes) > 10 and nodes == sorted(
        build_reference_subtree(
            rules, 1, expanded_bins, np.repeat([0, 1], counts.sum(axis=1))
        )
    )


def test_identical_reports_are_aggregated_but_count_individually_for_sampling_and_leaf_size(
    spark,
):
    df = make_design_matrix(
        spark.range(10_000), [F.col("id") % 2] * 7, F.col("id") % 2 == 1
    )
    with training_set(df) as training:
        assert_rows_equal(
            training.profiles.select("negatives", "positives"), [(5000, 0), (0, 5000)]
        )
        # Each tree samples about 1,000 of the 5,000 reports on each side of the only possible split.
        node_counts = [
            training.fit(
                ForestParams(trees=3, min_leaf_rows=min_rows)
            ).forest.node_count
            for min_rows in (850, 1150)
        ]
    assert node_counts == [9, 3]


def test_distributed_node_splitting_produces_same_trees(design, monkeypatch):
    monkeypatch.setattr(forest, "MAX_ROWS_PER_TASK", 1500)
    with training_set(design) as training:
        baseline = training.fit(FOREST_SETTING).forest
        monkeypatch.setattr(growth, "MAX_BRANCH_PROFILES", 250)
        distributed = training.fit(FOREST_SETTING).forest
    assert baseline.node_count > 100 and collect_sorted_rows(
        baseline.table
    ) == collect_sorted_rows(distributed.table)


def test_large_forest_produces_same_scores_without_collecting_to_driver(
    design, monkeypatch
):
    model = fit_forest(design, FOREST_SETTING)
    df = design.union(design.where("label = 1"))
    expected = collect_sorted_rows(model.score(df))
    for name, value in {
        "MAX_SENT_NODES": 0,
        "GROVE_NODES": 100,
        "BLOCK_PROFILES": 2500,
    }.items():
        monkeypatch.setattr(voting, name, value)
    stored_forest = voting.Forest(model.forest.table)
    assert (
        collect_sorted_rows(
            SeverityModel(stored_forest, FOREST_SETTING, MODEL_FEATURES).score(df)
        )
        == expected
    )
    assert "trees" not in vars(stored_forest)


def test_fit_reads_each_report_once(spark, design):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    fit_forest(design.mapInArrow(count_rows, design.schema), FOREST_SETTING)
    assert rows_read.value == 4000


@pytest.mark.parametrize("sent_nodes", [0, voting.MAX_SENT_NODES])
def test_cross_validation_scores_identical_reports_once_and_weights_by_count(
    spark, monkeypatch, sent_nodes
):
    materialized_dfs = []

    def materialize_spy(df, original=search.materialize):
        materialized_dfs.append(materialized_df := original(df))
        return materialized_df

    monkeypatch.setattr(search, "materialize", materialize_spy)
    monkeypatch.setattr(voting, "MAX_SENT_NODES", sent_nodes)
    monkeypatch.setattr(voting, "GROVE_NODES", 8)
    split = split_rows(
        make_design_matrix(
            spark.range(3000), [F.col("id") % 5] * 7, F.col("id") % 7 <= F.col("id") % 5
        )
    )
    (trial,) = search.cross_validate(split, [FOREST_SETTING])
    assert [scores.count() for scores in materialized_dfs] == [5, 5, 5]
    scored = (
        fit_forest(split.train.where("fold != 2"), FOREST_SETTING)
        .score(split.train.where("fold = 2"))
        .toPandas()
    )
    assert trial.fold_aps[2] == pytest.approx(
        reference_average_precision(scored.score, scored.label)
    )


@pytest.mark.parametrize("branch_profiles", [250, growth.MAX_BRANCH_PROFILES])
def test_jointly_fitted_forests_match_separately_fitted_forests(
    design, monkeypatch, branch_profiles
):
    compatible_params = [
        ForestParams(2, 12, 2),
        ForestParams(4, 5, 2, "log2"),
        ForestParams(5, 1, 2),
    ]
    other_params = ForestParams(4, 5, 10)
    assert forest.group_compatible_params(
        [*compatible_params, other_params], len(MODEL_FEATURES)
    ) == [compatible_params, [other_params]]
    with training_set(design) as training:
        separate_models = [training.fit(params) for params in compatible_params]
        monkeypatch.setattr(growth, "MAX_BRANCH_PROFILES", branch_profiles)
        joint_models = training.fit_family(compatible_params, MODEL_FEATURES)
    assert [collect_sorted_rows(model.forest.table) for model in joint_models] == [
        collect_sorted_rows(model.forest.table) for model in separate_models
    ]


def test_histogram_pass_samples_only_for_trees_with_large_nodes(monkeypatch):
    sampled_tree_ids = []

    def default_rng_spy(seeds, original=np.random.default_rng):
        sampled_tree_ids.append(seeds[1])
        return original(seeds)

    monkeypatch.setattr(np.random, "default_rng", default_rng_spy)
    state = growth.GrowthState(
        [(100, 6)],
        SplitRules(1, 6, 2, np.array([[0]]), (1.0, 1.0)),
        {"age": np.array([0.5])},
    )
    block = pa.record_batch(
        {
            "age": [0.0, 1.0],
            "negatives": [90, 10],
            "positives": [10, 90],
            "block": [0, 0],
        }
    )
    histograms = growth._build_histograms(state, {(3, 1), (70, 1)}, iter([block]))
    assert (
        [batch["tree"][0].as_py() for batch in histograms]
        == sampled_tree_ids
        == [3, 70]
    )

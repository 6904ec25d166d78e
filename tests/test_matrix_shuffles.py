"""Tests for shuffle counts and join strategies when building the feature matrix. Reports are synthetic."""

import re
from datetime import date

import pytest

from casesift import execution
from casesift.operators import ranking
from casesift.plans import inputs
from casesift.plans.modeling.training import forest_holdout_scores
from casesift.sources.tables import publish_tables, read_case_tables
from tests.support import assert_matches_sql, create_data_dir


def create_cohort_data_dir(path, extra_drugs=()):
    return create_data_dir(
        path,
        reports=[(str(i), date(2024, 1, 1), None, "1", "US") for i in range(600)],
        patients=[(str(i), "2", 20.0 + i % 5) for i in range(600)],
        drugs=[
            *[(str(i % 600), f"drug {i % 7}", "PS") for i in range(1500)],
            *extra_drugs,
        ],
        outcomes=[(str(i), "HO") for i in range(0, 600, 3)],
    )


def get_shuffle_keys_and_join_types(df, capsys):
    df.explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    return sorted(re.findall(r"hashpartitioning\((report_id.*), \d+\)", plan)), sorted(
        re.findall(r"(\w+)Join", plan)
    )


def test_training_shuffles_each_table_once_and_uses_shuffled_hash_joins(
    spark, cluster_plans, tmp_path, monkeypatch, capsys
):
    plans = []

    def materialize_spy(df, original=ranking.materialize):
        plans.append(get_shuffle_keys_and_join_types(df, capsys))
        return original(df)

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    assert forest_holdout_scores(spark, create_cohort_data_dir(tmp_path)).count() == 600
    assert plans == [(["report_id"] * 4, ["ShuffledHash"] * 3)]


@pytest.mark.parametrize(
    ("hot_id", "further_shuffles", "drug_join"),
    [("7", ["report_id, drug_name"], "SortMerge"), (None, [], "ShuffledHash")],
)
def test_only_skewed_report_triggers_shuffle_by_drug_name(
    spark,
    cluster_plans,
    tmp_path,
    monkeypatch,
    capsys,
    hot_id,
    further_shuffles,
    drug_join,
):
    monkeypatch.setattr(execution, "GROUPED_TASK_ROWS", 300)
    data_dir = create_cohort_data_dir(
        tmp_path, [(hot_id, f"aspirin {i % 900}", "C") for i in range(1000)]
    )
    with inputs.whole_feature_matrix(spark, data_dir) as matrix:
        shuffles, joins = get_shuffle_keys_and_join_types(matrix, capsys)
        assert_matches_sql(matrix, "build_feature_matrix", data_dir)
    assert shuffles == ["report_id"] * 4 + further_shuffles
    assert joins == ["ShuffledHash", "ShuffledHash", drug_join]


def test_published_bucketed_tables_are_not_shuffled(
    spark, odd_dir, cluster_plans, capsys
):
    published = publish_tables(
        spark, read_case_tables(spark, odd_dir), "kept_in_buckets", buckets=3
    )
    with inputs.whole_feature_matrix(spark, published) as matrix:
        shuffles, _ = get_shuffle_keys_and_join_types(matrix, capsys)
        assert_matches_sql(matrix, "build_feature_matrix", odd_dir)
    assert shuffles == []

"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from casesift.catalog import get_all_jobs, has_sql
from tests.support import assert_matches_sql, sample_dir

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# Jobs that must still return rows on empty input, or need special handling to return none.
JOBS_SUPPORTING_EMPTY_INPUT = [
    "manifest_totals",
    "staged_folder_size",
    "flatten_report_files",
    "load_typed_tables",
    "reload_stored_tables",
    "feature_summary",
    "feature_positive_rates",
    "severity_by_risk_factors",
    "balanced_class_weights",
    "pr_curve",
    "average_precision",
    "pr_area_and_lift",
    "roc_area_and_error",
    "classification_report",
    "recall_thresholds",
    "review_workload_gains",
    "watchlist_exposure",
    "frequent_drug_combinations",
    "adjusted_signal_scores",
    "sex_specific_reactions",
    "refresh_feature_matrix",
    "duplicate_case_groups",
    "stream_daily_intake",
    "stream_triage_queue",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_cluster_plans(
    spark, odd_dir, cluster_plans, name
):
    assert_matches_sql(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", JOBS_SUPPORTING_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir)

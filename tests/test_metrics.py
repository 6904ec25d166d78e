import random

import numpy as np
import pytest

from casesift.catalog import load_sql
from casesift.execution import create_literal_df
from casesift.operators import metrics
from casesift.plans.cohort.jobs import approx_feature_quantiles
from casesift.plans.evaluation.jobs import approx_average_precision
from casesift.plans.triage.jobs import approx_alert_cutoffs, triage_queue
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    parse_utc_timestamp,
    reference_average_precision,
    run_sql,
    sample_dir,
)

TIED_SCORE_ROWS = [
    (0.9, 1),
    (0.9, 0),
    (0.8, 1),
    (0.6, 0),
    (0.55, 1),
    (0.4, 0),
    (0.4, 1),
    (0.1, 0),
]


def make_scores_df(spark, rows):
    return create_literal_df(spark, rows, "score double, label int")


def test_metrics_with_tied_scores(spark):
    ranking_metrics = metrics.compute_ranking_metrics(
        make_scores_df(spark, TIED_SCORE_ROWS)
    ).select("average_precision", "pr_auc", "baseline")
    assert_rows_equal(ranking_metrics, [(491 / 840, 1037 / 1680, 0.5)])
    report = metrics.build_classification_report(
        metrics.compute_confusion_counts(make_scores_df(spark, TIED_SCORE_ROWS))
    )
    assert_rows_equal(
        report.where("row_name NOT LIKE '%avg'"),
        [
            ("0", 2 / 3, 1 / 2, 4 / 7, 4),
            ("1", 3 / 5, 3 / 4, 2 / 3, 4),
            ("accuracy", None, None, 5 / 8, 8),
        ],
    )


def test_metrics_are_zero_without_positives(spark):
    scores_df = make_scores_df(spark, [(0.9, 0), (0.2, 0)])
    threshold_metrics = metrics.compute_threshold_metrics(scores_df)
    assert_rows_equal(
        metrics.summarize_threshold_metrics(threshold_metrics).select(
            "average_precision", "pr_auc", "lift"
        ),
        [(0, 0, None)],
    )
    assert_rows_equal(metrics.find_recall_thresholds(threshold_metrics, [50]), [])
    assert_rows_equal(
        metrics.estimate_average_precision(scores_df, 0.005), [(2, 0, 0, 0, 0)]
    )


@pytest.mark.parametrize("width", [0.5, 1e-5, 1e-12])
def test_average_precision_bounds_stay_tight_for_clustered_scores(spark, width):
    rng = random.Random(5)
    rows = [
        (0.5 + width * risk, int(rng.random() < risk))
        for risk in (rng.random() for _ in range(3000))
    ]
    result = metrics.estimate_average_precision(
        make_scores_df(spark, rows), 0.005
    ).first()
    assert (
        result.lower_bound
        <= reference_average_precision(*zip(*rows))
        <= result.upper_bound
    )
    assert (
        result.lower_bound
        <= result.estimate
        <= result.upper_bound
        <= result.lower_bound + 0.005
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


def test_approx_average_precision_bounds_contain_exact_value(spark, data_dir):
    (exact,) = run_sql(load_sql("average_precision"), data_dir).to_pylist()
    result = approx_average_precision(spark, data_dir).first()
    assert (result.report_count, result.positives) == (
        exact["report_count"],
        exact["positives"],
    )
    assert (
        result.lower_bound
        <= exact["average_precision"]
        <= result.upper_bound
        <= result.lower_bound + 0.005
    )


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, data_dir):
    matrix = run_sql(load_sql("build_feature_matrix"), data_dir).to_pandas()
    result = approx_feature_quantiles(spark, data_dir).collect()
    assert len(result) == 3 * 2 * 6
    for feature, label, percentile, count, estimate in result:
        values = matrix[matrix.severe_outcome == label][feature].to_numpy(float)
        assert count == len(values) and estimate in values
        assert np.sum(values < estimate) <= (percentile / 100 + 0.005) * count + 1
        assert np.sum(values <= estimate) >= (percentile / 100 - 0.005) * count - 1


def test_approx_alert_cutoffs_match_capacity_within_tolerance(spark, data_dir):
    valid_scores = run_sql(
        "SELECT year(scored_at) AS y, score FROM risk_scores WHERE score BETWEEN 0 AND 1",
        data_dir,
    )
    scores_by_year = {
        year: scores.to_numpy()
        for year, scores in valid_scores.to_pandas().groupby("y").score
    }
    result = approx_alert_cutoffs(spark, data_dir).collect()
    assert len(result) == 5 * len(scores_by_year)
    for year, capacity, count, cutoff in result:
        assert count == len(scores_by_year[year]) and cutoff in scores_by_year[year]
        assert (
            np.sum(scores_by_year[year] > cutoff)
            <= (capacity / 100 + 0.001) * count + 1
        )
        assert (
            np.sum(scores_by_year[year] >= cutoff)
            >= (capacity / 100 - 0.001) * count - 1
        )


def test_triage_queue_skips_top_scores_without_stored_reports(spark, tmp_path):
    scores = [
        (f"unstored {i}", parse_utc_timestamp("2026-01-01"), 0.9) for i in range(30)
    ]
    scores += [
        ("10", parse_utc_timestamp("2026-01-01"), 0.2),
        ("9", parse_utc_timestamp("2026-01-01"), 0.2),
    ]
    data_dir = create_data_dir(
        tmp_path, risk_scores=scores, reports=[{"report_id": "9"}, {"report_id": "10"}]
    )
    assert_rows_equal(
        triage_queue(spark, data_dir, length=1), [(1, "10", 0.2, None, None, [], [])]
    )

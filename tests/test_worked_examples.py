"""Tests on small synthetic tables, with expected results calculated by hand independently of the SQL statements."""

import json
import math
from datetime import date

import pytest

from casesift.plans.acquisition import jobs as acquisition
from casesift.plans.cohort import jobs as cohort
from casesift.plans.drugs import names, severity, signals
from casesift.plans.evaluation import jobs as evaluation
from casesift.plans.quality import jobs as quality
from casesift.plans.triage import jobs as triage
from tests.support import (
    write_parquet_part,
    assert_rows_equal,
    create_data_dir,
    make_manifest_json,
    parse_utc_timestamp,
    make_raw_file_row,
)


def make_case(
    drugs="", reactions="", severe=False, age=40.0, day="2020-02-01", sex="1"
):
    return {
        "drugs": drugs,
        "reactions": reactions,
        "severe": severe,
        "age": age,
        "day": day,
        "sex": sex,
    }


def create_cases_data_dir(base_dir, cases):
    """Write cases to the five tables with sequential IDs. Each letter is a primary suspect drug or a reaction."""
    indexed_cases = [(str(index), case) for index, case in enumerate(cases)]
    return create_data_dir(
        base_dir,
        reports=[
            (report_id, date.fromisoformat(case["day"]), None, "1", "US")
            for report_id, case in indexed_cases
        ],
        patients=[
            (report_id, case["sex"], case["age"]) for report_id, case in indexed_cases
        ],
        drugs=[
            (report_id, name, "PS")
            for report_id, case in indexed_cases
            for name in case["drugs"]
        ],
        reactions=[
            (report_id, term)
            for report_id, case in indexed_cases
            for term in case["reactions"]
        ],
        outcomes=[
            (report_id, "HO") for report_id, case in indexed_cases if case["severe"]
        ],
    )


def test_age_adjustment_removes_crude_association(spark, tmp_path):
    # Both drugs have severe odds of 4:1 at age 80 and 1:4 at age 30, but A is mostly given to older patients.
    cells = [("A", 80.0, 8, 2), ("B", 80.0, 4, 1), ("A", 30.0, 1, 4), ("B", 30.0, 2, 8)]
    cases = [
        make_case(drug, severe=i < n_severe, age=age)
        for drug, age, n_severe, n_non_severe in cells
        for i in range(n_severe + n_non_severe)
    ]
    result = severity.adjusted_drug_severity(
        spark, create_cases_data_dir(tmp_path, cases)
    )
    assert_rows_equal(
        result,
        [("A", 15, 9, 1.0, (9 * 9) / (6 * 6)), ("B", 15, 6, 1.0, (6 * 6) / (9 * 9))],
    )


def test_reporting_and_odds_ratios_from_contingency_table(spark, tmp_path):
    cases = (
        [make_case("Aa", "X")] * 3
        + [make_case("A", "Y")]
        + [make_case("B", "X")] * 2
        + [make_case("B", "Y")] * 4
    )
    cases += [make_case("A"), make_case("", "X")]
    expected = [
        ("A", "X", 3, 4, 5, (3 / 4) / (2 / 6), 6.0),
        ("B", "Y", 4, 6, 5, (4 / 6) / (1 / 4), 6.0),
    ]
    assert_rows_equal(
        signals.drug_reaction_signals(spark, create_cases_data_dir(tmp_path, cases)),
        expected,
    )


def test_stratification_removes_signal_confounded_by_age(spark, tmp_path):
    # All older patients report X regardless of drug, and only older patients take A.
    cases = (
        [make_case("A", "X", age=80.0)] * 20
        + [make_case("B", "X", age=80.0)] * 2
        + [make_case("B", "Y", age=None)] * 88
    )
    data_dir = create_cases_data_dir(tmp_path, cases)
    columns = "drug", "reaction", "report_count", "expected_count", "is_signal"
    crude_df = signals.shrunk_signal_scores(spark, data_dir).filter("drug = 'A'")
    assert_rows_equal(crude_df.select(*columns), [("A", "X", 20, 20 * 22 / 110, True)])
    adjusted_df = signals.adjusted_signal_scores(spark, data_dir)
    assert_rows_equal(
        adjusted_df.select(*columns),
        [("A", "X", 20, 20.0, False), ("B", "Y", 88, 88.0, False)],
    )


def test_female_only_reaction_has_finite_odds_ratio(spark, tmp_path):
    cases = [make_case("A", "X", sex=sex) for sex in "22F0"] + [
        make_case("A", "Y", sex="1"),
        make_case("A", "Z", sex="M"),
    ]
    cases += [make_case("A", "Y", sex="2")] + [make_case("B", "X", sex="2")] * 3
    odds_ratio = (3.5 / 1.5) / (0.5 / 2.5)
    ci_factor = math.exp(1.96 * math.sqrt(1 / 3.5 + 1 / 1.5 + 1 / 0.5 + 1 / 2.5))
    result = signals.sex_specific_reactions(
        spark, create_cases_data_dir(tmp_path, cases)
    )
    assert_rows_equal(
        result,
        [
            (
                "A",
                "X",
                3,
                0,
                4,
                2,
                odds_ratio,
                odds_ratio / ci_factor,
                odds_ratio * ci_factor,
            )
        ],
    )


@pytest.mark.parametrize(
    ("severe", "area", "error"),
    [
        # DeLong placement values are 1 and 1/2 for the two severe reports, and 1/2, 3/4 and 1 for the others.
        ("ac", 3 / 4, math.sqrt((1 / 8) / 2 + (1 / 16) / 3)),
        ("a", 1.0, None),
        ("", None, None),
    ],
)
def test_roc_auc_counts_ties_as_half(spark, tmp_path, severe, area, error):
    scores = [
        (report_id, parse_utc_timestamp("2025-01-01"), score)
        for report_id, score in zip("abcde", [0.9, 0.7, 0.5, 0.5, 0.1])
    ]
    data_dir = create_data_dir(
        tmp_path,
        risk_scores=scores,
        outcomes=[(report_id, "DE") for report_id in severe],
    )
    assert_rows_equal(
        evaluation.roc_area_and_error(spark, data_dir), [(5, len(severe), area, error)]
    )


def test_signal_onset_is_first_quarter_with_positive_lower_bound(spark, tmp_path):
    days = ["2020-01-05"] * 3 + ["2020-04-05"] * 5 + ["2021-01-01"] * 2
    data_dir = create_cases_data_dir(
        tmp_path,
        [make_case("A", "X", day=day) for day in days]
        + [make_case("B", "Y", day=days[3])] * 24,
    )

    def lower_bound(observed, expected):
        return math.log2(observed / expected) - 3.3 / observed**0.5 - 2 / observed**1.5

    onsets_df = signals.signal_onsets(spark, data_dir).filter("drug = 'A'")
    assert_rows_equal(
        onsets_df,
        [("A", "X", date(2020, 4, 1), 8, 8 * 8 / 32, lower_bound(8.5, 2.5), 2)],
    )
    scores_df = signals.shrunk_signal_scores(spark, data_dir).select(
        "drug", "expected_count", "is_signal"
    )
    assert_rows_equal(
        scores_df, [("A", 10 * 10 / 34, True), ("B", 24 * 24 / 34, False)]
    )


def test_top_reactions_break_ties_by_name_and_count_reports_without_reactions(
    spark, tmp_path
):
    data_dir = create_cases_data_dir(
        tmp_path,
        [make_case("A", "ZzY"), make_case("A", "ZX"), make_case("AB"), make_case("A")],
    )
    expected = [("A", "Z", 1, 2, 0.5), ("A", "X", 2, 1, 0.25)]
    assert_rows_equal(
        signals.top_reactions_per_drug(spark, data_dir, count=2), expected
    )


def test_spike_must_exceed_previous_four_quarters(spark, tmp_path):
    counts = {
        "2019-03-31": 3,
        "2020-01-01": 3,
        "2020-06-30": 4,
        "2021-04-01": 4,
        "2022-07-01": 2,
    }
    data_dir = create_cases_data_dir(
        tmp_path,
        [
            make_case("A", "X", day=day)
            for day, count in counts.items()
            for _ in range(count)
        ],
    )
    expected = [("A", "X", date(2019, 1, 1), 3, 0), ("A", "X", date(2020, 4, 1), 4, 3)]
    assert_rows_equal(signals.reaction_spikes(spark, data_dir), expected)


def test_drug_pair_severity_is_compared_with_each_drug_without_the_other(
    spark, tmp_path
):
    cases = [make_case("AB", severe=True)] * 3 + [
        make_case("AB"),
        make_case("A", severe=True),
        make_case("A"),
    ]
    result = severity.drug_pair_severity(
        spark, create_cases_data_dir(tmp_path, cases), min_reports=4
    )
    assert_rows_equal(result, [("A", "B", 4, 3, 0.75, 0.5, None)])


@pytest.fixture
def two_years(tmp_path):
    """Create reports for three men and one woman in 2020, the reverse in 2021, and one more in 2021 with a null age."""
    cases_2020 = [
        make_case("A", severe=True),
        make_case("AB"),
        make_case("A"),
        make_case("", sex="2"),
    ]
    cases_2021 = [
        make_case("A", severe=sex == "2", day="2021-05-01", sex=sex) for sex in "1222"
    ]
    return create_cases_data_dir(
        tmp_path, [*cases_2020, *cases_2021, make_case(day="2021-05-01", age=None)]
    )


def test_population_stability_index_for_swapped_proportions(spark, two_years):
    # With additive smoothing of 0.5 per bin, the proportions go from 0.7 and 0.3 to 0.3 and 0.7.
    drift_df = cohort.feature_drift(spark, two_years).filter(
        "feature IN ('is_male', 'patient_age')"
    )
    assert_rows_equal(
        drift_df,
        [
            (2021, "is_male", 4, 4, 2 * 0.4 * math.log(7 / 3)),
            (2021, "patient_age", 4, 4, 0.0),
        ],
    )


def test_yearly_trends_and_subtotals(spark, two_years):
    expected = [
        (2020, 4, 4, 40.0, 1.0, 0.0, 0.25, None),
        (2021, 5, 4, 40.0, 1.0, 0.0, 0.75, 0.25),
    ]
    assert_rows_equal(cohort.yearly_cohort_trends(spark, two_years), expected)
    cube_df = cohort.severity_by_risk_factors(spark, two_years).filter(
        "age_band || high_risk || reporter = 'ALLALLALL'"
    )
    expected = [("0-1", 7, 4, 4 / 7), ("2-4", 1, 0, 0.0), ("ALL", 8, 4, 0.5)]
    assert_rows_equal(cube_df.drop("age_band", "high_risk", "reporter"), expected)


def test_sex_conflict_check_ignores_invalid_rows(spark, tmp_path):
    patients = [
        ("agree", "1", 30.0),
        ("agree", "1", 31.5),
        ("conflict", "1", 30.0),
        ("conflict", "M", 30.0),
    ]
    patients += [("saved", "2", 120.0), ("saved", "1", 121.0), ("saved", None, 5.0)]
    patients += [("nan", "1", math.nan), (None, "1", 1.0)]
    result = cohort.clean_patients(spark, create_data_dir(tmp_path, patients=patients))
    assert_rows_equal(result, [("agree", 31.5, "1"), ("saved", 120.0, "2")])


def test_labels_and_modeling_dataset(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        reports=[
            ("A", date(2020, 1, 1), "2", "3", "US"),
            ("B", None, "1", None, None),
            ("C",),
        ],
        patients=[("A", "F", 2.5), ("B", "UNK", 70.0)],
        drugs=[("A", "Aspirin", "PS"), ("A", "ASPIRIN.", "PS"), ("A", "-", "C")],
        outcomes=[
            ("A", "LT"),
            ("A", "LT"),
            ("A", "OT"),
            ("B", "DS"),
            ("B", None),
            ("Z", "DE"),
        ],
    )
    assert_rows_equal(
        cohort.severe_outcome_labels(spark, data_dir),
        [("A", 1, 2), ("B", 0, 1), ("C", 0, 0)],
    )
    expected = [
        ("A", "3", 2.5, "F", 2020, 3, 2, 1, 1, 0),
        ("B", None, 70.0, "UNK", None, 0, 0, 0, 0, -1),
    ]
    assert_rows_equal(cohort.modeling_dataset(spark, data_dir), expected)
    assert_rows_equal(names.normalized_polypharmacy(spark, data_dir), [("A", 3, 1)])


def test_data_quality_checks_on_staged_lines(spark, tmp_path):
    reports = [
        ("A", "20200101"),
        ("B", "20200230"),
        ("B", "20200230"),
        ("B", None),
        (None, None),
    ]
    lines = [
        ("reports", json.dumps({"report_id": report_id, "receive_date": day}))
        for report_id, day in reports
    ]
    lines += [
        ("drugs", json.dumps({"report_id": report_id}))
        for report_id in ("A", "B", "Z", "Z", None)
    ] + [("drugs", "{")]
    data_dir = create_data_dir(tmp_path, staged_lines=lines)
    assert_rows_equal(
        quality.primary_key_violations(spark, data_dir),
        [("repeated", "B", 3, 2), ("null", None, 1, 1)],
    )
    assert_rows_equal(quality.foreign_key_orphans(spark, data_dir), [("drugs", "Z", 2)])
    assert_rows_equal(
        quality.cast_failures(spark, data_dir), [("receive_date", "20200230", 2)]
    )
    status_counts_by_table = {
        "reports": {"accepted": 1, "repeated_id": 3, "null_id": 1},
        "drugs": {
            "accepted": 2,
            "rejected_report": 1,
            "missing_report": 2,
            "malformed_line": 1,
        },
    }
    expected = [
        (table, *status_count)
        for table, counts in status_counts_by_table.items()
        for status_count in counts.items()
    ]
    assert_rows_equal(quality.load_preview(spark, data_dir), expected)


def test_pending_downloads_and_staged_file_listing(spark, tmp_path):
    year_by_url = {
        "q1/a.json.zip": "2020",
        "q2/a.json.zip": "2021",
        "q1/b.json.zip": "2020",
        "q1/c.json.zip": "2010",
    }
    entries = [
        {"display_name": year, "file": url, "size_mb": "1.5"}
        for url, year in year_by_url.items()
    ]
    files = [
        make_raw_file_row("b.json", "é"),
        make_raw_file_row("old/a.json", "", is_link=True),
    ]
    data_dir = create_data_dir(
        tmp_path,
        manifests=[("m", make_manifest_json(*entries, entries[0]))],
        raw_files=files,
    )
    expected = [
        ("q1/a.json.zip", "a.json", 1.5, 1),
        ("q2/a.json.zip", "a.json", 1.5, 1),
    ]
    assert_rows_equal(acquisition.pending_downloads(spark, data_dir), expected)
    expected = [("b.json", False, 2, True), ("old/a.json", True, 0, False)]
    assert_rows_equal(acquisition.staged_file_listing(spark, data_dir), expected)


def test_monthly_queues_group_by_utc_month_and_break_ties_by_string_id(spark, tmp_path):
    scores = [
        ("9", "2026-01-31T23:59", 0.5),
        ("10", "2026-01-01", 0.5),
        ("11", "2026-02-01", 0.1),
    ]
    scores.append(("not stored", "2026-01-02", 1.0))
    tables = {
        "risk_scores": [
            (report_id, parse_utc_timestamp(timestamp), score)
            for report_id, timestamp, score in scores
        ]
    }
    data_dir = create_data_dir(tmp_path, reports=[("9",), ("10",), ("11",)], **tables)
    expected = [
        (date(2026, 1, 1), None, 1, "10", 0.5, 2),
        (date(2026, 2, 1), None, 1, "11", 0.1, 1),
    ]
    assert_rows_equal(triage.monthly_triage_queues(spark, data_dir, length=1), expected)


def test_data_quality_checks_on_stored_reports(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        reports=[
            ("A", None, "1", "1", "US"),
            ("B", None, "2"),
            ("C", None, "1"),
            ("D",),
            ("E",),
        ],
        patients=[
            ("A", "1", 5.0),
            ("B", "1", 5.0),
            ("B", "2", 5.0),
            ("C", "1", 130.0),
            ("D", "1", math.nan),
        ],
        outcomes=[("A", "HO"), ("A", "DE"), ("B", "DS")],
    )
    expected = [
        (reason, 1, 0, 0.0)
        for reason in (
            "sex_conflict",
            "age_out_of_range",
            "missing_values",
            "no_patient",
        )
    ]
    assert_rows_equal(
        quality.cohort_attrition(spark, data_dir), [("included", 1, 1, 1.0), *expected]
    )
    age_missingness_df = quality.missingness_by_severity(spark, data_dir).filter(
        "field_name = 'patient_age'"
    )
    assert_rows_equal(
        age_missingness_df,
        [("patient_age", 1, 1, 0, 0.0), ("patient_age", 0, 4, 2, 50.0)],
    )
    expected = [
        ("serious", "DE+HO", 1, 1, False),
        ("not_serious", "DS", 1, 0, True),
        ("serious", "", 1, 0, True),
    ]
    assert_rows_equal(
        quality.serious_flag_agreement(spark, data_dir),
        [*expected, ("unknown", "", 2, 0, False)],
    )


def test_drugs_rank_by_severe_rate_then_report_count(spark, tmp_path):
    cases = [
        make_case("ABC", severe=True),
        make_case("AB"),
        make_case("B", severe=True),
        make_case("B"),
        make_case("CD", severe=True),
    ]
    ranking_df = severity.drug_severity_ranking(
        spark, create_cases_data_dir(tmp_path, cases), min_reports=2, watchlist=["a"]
    )
    expected = [
        ("C", 2, 1.0, False, 1),
        ("B", 4, 0.5, False, 2),
        ("A", 2, 0.5, True, 3),
    ]
    assert_rows_equal(
        ranking_df.select(
            "drug", "report_count", "severe_rate", "on_watchlist", "severity_rank"
        ),
        expected,
    )


def test_calibration_gains_and_subgroup_metrics(spark, tmp_path):
    data_dir = create_cases_data_dir(
        tmp_path,
        [
            make_case(severe=True),
            make_case(),
            make_case(severe=True),
            make_case(day="2021-01-01"),
        ],
    )
    write_parquet_part(
        data_dir,
        "risk_scores",
        [
            (report_id, parse_utc_timestamp("2026-01-01"), score)
            for report_id, score in zip("0123", (1.0, 0.6, 0.4, 0.2))
        ],
    )
    assert_rows_equal(
        evaluation.score_calibration(spark, data_dir, bins=2),
        [(0, 2, 1, 0.3, 0.5), (1, 2, 1, 0.8, 0.5)],
    )
    gains_df = evaluation.review_workload_gains(spark, data_dir).filter(
        "decile IN (1, 5, 6)"
    )
    assert_rows_equal(
        gains_df, [(1, 1, 1, 0.5, 1.0), (5, 2, 1, 0.5, 0.5), (6, 3, 2, 1.0, 2 / 3)]
    )
    year_metrics_df = evaluation.metrics_by_subgroup(spark, data_dir).filter(
        "group_value = '2020'"
    )
    assert_rows_equal(
        year_metrics_df, [("report_year", "2020", 3, 2, 2 / 3, (1 + 2 / 3) / 2, 0.5)]
    )

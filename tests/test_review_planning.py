"""Tests for calibration, wait times and severity upgrades against brute-force reference results."""

import math
import random
from datetime import date, timedelta

import pytest

from casesift.plans.evaluation.jobs import calibrate_risk_scores
from casesift.plans.triage.jobs import revision_upgrades, triage_waiting_times
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    parse_utc_timestamp,
    read_table_rows,
)


@pytest.fixture(scope="module")
def scored(tmp_path_factory):
    """Return scores (with ties, arrival bursts and idle days), the severe report IDs and the data directory."""
    rng = random.Random(12)
    day_offsets = [
        rng.choice([0, 0, 0, 1, 17, 17, rng.randrange(40)]) for _ in range(400)
    ]
    timestamps = [
        parse_utc_timestamp("2024-12-10") + timedelta(day, hours=rng.choice([0, 3, 23]))
        for day in day_offsets
    ]
    scores = [
        (str(i), ts, round(rng.uniform(0.1, 0.9), rng.choice([1, 2])))
        for i, ts in enumerate(timestamps)
    ]
    scores += [
        ("low", parse_utc_timestamp("2025-01-01"), 0.0),
        ("high", parse_utc_timestamp("2025-01-01"), 1.0),
    ]
    severe_ids = {
        report_id for report_id, _, score in scores if rng.random() < score**2
    }
    tables = {
        "risk_scores": [*scores, ("invalid", timestamps[0], 1.5)],
        "outcomes": [(key, "HO") for key in severe_ids] * 2,
    }
    return (
        scores,
        severe_ids,
        create_data_dir(tmp_path_factory.mktemp("scored"), **tables),
    )


def simulate_wait_times(scores, sort_key, capacity):
    day, wait_days = min(ts.date() for _, ts, _ in scores), {}
    while len(wait_days) < len(scores):
        queue = sorted(
            (row for row in scores if row[0] not in wait_days and row[1].date() <= day),
            key=sort_key,
        )
        wait_days |= {
            report_id: (day - ts.date()).days for report_id, ts, _ in queue[:capacity]
        }
        day += timedelta(1)
    return wait_days


@pytest.mark.parametrize("capacity", [None, 1])
def test_wait_times_match_daily_queue_simulation(
    spark, cluster_plans, scored, tmp_path, capacity
):
    scores, severe_ids, data_dir = scored
    dates = [ts.date() for _, ts, _ in scores]
    daily_capacity = capacity or math.ceil(
        len(scores) / ((max(dates) - min(dates)).days + 1)
    )
    risk_waits = simulate_wait_times(
        scores, lambda row: (-row[2], row[0]), daily_capacity
    )
    fifo_waits = simulate_wait_times(
        scores, lambda row: (row[1], row[0]), daily_capacity
    )
    expected = [
        (key, ts.date(), int(key in severe_ids), risk_waits[key], fifo_waits[key])
        for key, ts, _ in scores
    ]
    assert_rows_equal(
        triage_waiting_times(
            spark, data_dir, output_dir=str(tmp_path), daily_capacity=capacity
        ),
        expected,
    )
    (means,) = [
        row
        for row in read_table_rows(f"{tmp_path}/audit", "mean_waits")
        if row["severe_outcome"]
    ]
    assert means["mean_risk_wait_days"] == pytest.approx(
        sum(risk_waits[key] for key in severe_ids) / len(severe_ids)
    )


def test_calibration_matches_isotonic_regression_max_min_formula(
    spark, cluster_plans, scored
):
    scores, severe_ids, data_dir = scored
    fit_rows = [
        (score, report_id in severe_ids)
        for report_id, ts, score in scores
        if ts.year < 2025
    ]
    levels = sorted({score for score, _ in fit_rows})

    def positive_rate(lower, upper):
        labels = [label for score, label in fit_rows if lower <= score <= upper]
        return sum(labels) / len(labels)

    rates = {
        (low, high): positive_rate(low, high)
        for low in levels
        for high in levels
        if low <= high
    }

    def calibrate(score):
        floor_level = max(
            [level for level in levels if level <= score], default=levels[0]
        )
        return max(
            min(rates[low, high] for high in levels if high >= floor_level)
            for low in levels
            if low <= floor_level
        )

    expected = [
        (
            report_id,
            "fit" if ts.year < 2025 else "later",
            int(report_id in severe_ids),
            score,
            calibrate(score),
        )
        for report_id, ts, score in scores
    ]
    assert_rows_equal(calibrate_risk_scores(spark, data_dir), expected)
    uncalibrated_df = calibrate_risk_scores(spark, data_dir, cutoff="2000-01-01")
    assert_rows_equal(
        uncalibrated_df.select("subset", "probability"), [("later", None)] * len(scores)
    )


@pytest.mark.parametrize(
    "job", [calibrate_risk_scores, triage_waiting_times, revision_upgrades]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_revision_upgrades_lists_only_first_transition_to_severe(spark, tmp_path):
    histories = {
        "stored": "S",
        "undated": "S",
        "relapse": "SmSmSm",
        "graver": "SS",
        "milder": "Sm",
        "UNKNOWN": "mS",
    }
    feed = [
        {
            "delivery_id": 10 * report_index + day,
            "arrived_at": parse_utc_timestamp("2026-01-01T12:00") + timedelta(day),
            "safetyreportid": report_id,
            "seriousnessdeath": "1" if version == "S" else None,
        }
        for report_index, (report_id, versions) in enumerate(histories.items())
        for day, version in enumerate(versions)
    ]
    reports = [
        ("stored", date(2026, 1, 3)),
        ("undated", None),
        ("graver", date(2020, 1, 1)),
    ]
    data_dir = create_data_dir(
        tmp_path,
        report_feed=feed[::-1] * 2,
        reports=reports,
        outcomes=[("graver", "LT")],
    )
    day1_ts, day2_ts, day3_ts = (
        parse_utc_timestamp(f"2026-01-0{day}T12:00") for day in (1, 2, 3)
    )
    expected = [
        ("stored", 0, day1_ts, "stored", parse_utc_timestamp("2026-01-03"), -1.5, True),
        ("undated", 10, day1_ts, "stored", None, None, True),
        ("relapse", 22, day3_ts, "feed", day2_ts, 1.0, False),
    ]
    assert_rows_equal(revision_upgrades(spark, data_dir), expected)

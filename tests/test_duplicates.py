"""Tests for duplicate case detection against hand-computed results and all-pairs SQL. Cases are synthetic."""

import random
import re
from datetime import date, timedelta

from casesift.operators import duplicates
from casesift.plans.ingestion.jobs import merge_case_filings
from casesift.plans.quality.jobs import duplicate_case_groups
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    read_table_rows,
)


def make_report_row(
    report_id, drugs, reactions, day=0, age=60.0, sex="2", country="US"
):
    receive_date = date(1970, 1, 1) + timedelta(day)
    return (
        report_id,
        receive_date,
        "1",
        country,
        sex,
        age,
        [{"drug_name": name} for name in drugs],
        list(reactions),
        [],
    )


def test_matching_rules_and_transitive_group_ids(spark, tmp_path):
    filings = [
        make_report_row(10, [" a", "B", None, ""], "xy", day=30, age=61.9),
        make_report_row(9, "ab", "xyzw", day=60, age=62),
        make_report_row(11, "ab", "xy", day=91, age=62),
        make_report_row(12, "ab", "xy", age=58.9),
        make_report_row(13, "ab", "xy", sex="F"),
        make_report_row(14, "abcde", "xy"),
        make_report_row(15, "ab", "x"),
        make_report_row(7, "pq", "rs"),
        make_report_row(16, "pq", "rs"),
        *[
            make_report_row(report_id, "mnop", reaction)
            for report_id, reaction in ((20, "u"), (21, "v"))
        ],
        *[
            make_report_row(report_id, "ab", "xy", country=None)
            for report_id in (30, 31)
        ],
        *[make_report_row(report_id, "gh", "gh") for report_id in (99, 100)],
    ]
    data_dir = create_data_dir(
        tmp_path,
        case_filings=filings,
        reports=[("7", date(1970, 1, 1), None, None, "US")],
        patients=[("7", "2", 60.0)],
        drugs=[("7", "A", "PS"), ("7", "b ", "C"), ("15", "c", "C")],
        reactions=[("7", "x"), ("7", "Y"), ("7", "y"), ("15", "y")],
    )
    expected = [
        ("7", "7", 3),
        ("10", "7", 3),
        ("9", "7", 3),
        ("99", "100", 2),
        ("100", "100", 2),
    ]
    assert_rows_equal(duplicate_case_groups(spark, data_dir), expected)


def test_finds_all_matches_between_narrow_and_wide_reports_in_same_block(
    spark, cluster_plans, tmp_path, monkeypatch
):
    monkeypatch.setattr(duplicates, "PAIRED_ITEMS", 6)
    rng = random.Random(11)

    def sample_items(letters):
        return rng.sample(letters, rng.randint(1, 6))

    filings = [
        make_report_row(
            i,
            sample_items("abcdefghij"),
            sample_items("rstuvwxyz"),
            day=rng.randint(-70, 70),
            age=rng.uniform(0, 5),
        )
        for i in range(600)
    ]
    data_dir = create_data_dir(tmp_path, case_filings=filings)
    groups = duplicate_case_groups(spark, data_dir)
    assert 50 < groups.count() < 500
    assert_matches_sql(groups, "duplicate_case_groups", data_dir)


def test_merge_inserts_only_new_cases(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data",
        case_filings=[
            make_report_row(1, "ab", "xy"),
            make_report_row(2, "cd", "xy", day=5),
            make_report_row(3, "cd", "xy"),
            make_report_row(7, "e", "z"),
        ],
        reports=[("7", date(1970, 1, 9), None, None, "US")],
        patients=[("7", "2", 60.0)],
        drugs=[("7", "A", "PS"), ("7", "B", "C")],
        reactions=[("7", "X"), ("7", "Y")],
    )
    actions = merge_case_filings(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert_rows_equal(
        actions,
        [
            (1, "retold", "7"),
            (2, "retold", "3"),
            (3, "inserted", "3"),
            (7, "id_taken", "7"),
        ],
    )
    drugs = sorted(
        (row["report_id"], row["drug_name"])
        for row in read_table_rows(f"{tmp_path}/out", "drugs")
    )
    assert drugs == [("3", "c"), ("3", "d"), ("7", "A"), ("7", "B")]


def test_finds_all_matches_with_oversized_reports_and_unencoded_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(duplicates, "GATHERED_ITEMS", 8)
    monkeypatch.setattr(duplicates, "CODE_DIGITS", 1)
    rng = random.Random(5)
    names = [*"123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "~1", "~A"]
    base_cases = [
        (rng.sample(names, rng.randint(2, 8)), rng.sample(names, rng.randint(1, 5)))
        for _ in range(40)
    ]

    def perturb(items):
        return [name for name in items if rng.random() < 0.9] * rng.choice([1, 1, 3])

    filings = [
        make_report_row(
            i, *map(perturb, base_cases[i % 40]), day=rng.choice([0, 25, 50])
        )
        for i in range(160)
    ]
    orphan_drugs = [
        (str(i), name, "C")
        for i in range(0, 160, 4)
        for name in ("no", "report", "stored")
    ]
    data_dir = create_data_dir(tmp_path, case_filings=filings, drugs=orphan_drugs)
    groups = duplicate_case_groups(spark, data_dir)
    assert 80 < groups.count() < 160
    assert_matches_sql(groups, "duplicate_case_groups", data_dir)


def test_only_exact_duplicates_are_grouped_by_items(
    spark, tmp_path, monkeypatch, capsys
):
    group_counts = []

    def materialize_spy(df, original=duplicates.materialize):
        df.explain()
        materialized_df = original(df)
        if re.search(r"hashpartitioning\(.*drugs#", capsys.readouterr().out):
            group_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(duplicates, "materialize", materialize_spy)
    unique_filings = [
        make_report_row(i, [f"a{i}", f"b{i}"], "xy") for i in range(10, 60)
    ]
    duplicate_filings = [
        make_report_row(1, "ab", "xy"),
        make_report_row(2, "ab", "xy"),
        make_report_row(3, "abc", "xy", day=9),
    ]
    groups = duplicate_case_groups(
        spark,
        create_data_dir(tmp_path, case_filings=unique_filings + duplicate_filings),
    )
    assert_rows_equal(groups, [("1", "1", 3), ("2", "1", 3), ("3", "1", 3)])
    assert group_counts == [1]

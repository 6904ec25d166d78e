"""Compare pairs and frequent itemsets with brute-force enumeration, including the wide-report code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from casesift.execution import create_literal_df
from casesift.operators import baskets
from casesift.operators.baskets import Baskets
from casesift.operators.itemsets import mine_frequent_itemsets
from casesift.plans.drugs import severity, signals
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    sample_dir,
    read_table_rows,
)


@pytest.fixture
def narrow_limit(monkeypatch):
    """Lower the width threshold so reports with more than six rows are treated as wide."""
    monkeypatch.setattr(baskets, "MAX_WIDTH", 6)


def make_random_baskets(seed, prefix):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 2, 2, 3]) for _ in range(60)] + [12, 15, 20, 25, 40]
    return {
        str(report_id): [f"{prefix}{int(30 * rng.random() ** 3)}" for _ in range(size)]
        for report_id, size in enumerate(sizes)
    }


def make_items_df(spark, items_by_report, kind):
    return create_literal_df(
        spark,
        [
            (report_id, item)
            for report_id in items_by_report
            for item in items_by_report[report_id]
        ],
        f"report_id string, {kind} string",
    )


@pytest.mark.parametrize(
    "second, min_reports", [("x", 3), ("x", 4), ("y", 1), ("y", 4)]
)
def test_frequent_pairs_include_all_supporting_reports(
    spark, narrow_limit, cluster_plans, second, min_reports
):
    baskets_by_kind = {
        "x": make_random_baskets(1, "x"),
        "y": make_random_baskets(2, "y"),
    }
    expected = defaultdict(list)
    for report_id in baskets_by_kind["x"]:
        for a, b in product(
            set(baskets_by_kind["x"][report_id]),
            set(baskets_by_kind[second][report_id]),
        ):
            if a < b:
                expected[a, b].append(report_id)

    report_baskets = Baskets.collect(
        {
            kind: make_items_df(spark, baskets_by_kind[kind], kind)
            for kind in baskets_by_kind
        }
    )
    actual = defaultdict(list)
    for report_id, a, b in report_baskets.pairs("x", second, min_reports).collect():
        actual[a, b].append(report_id)
    assert report_baskets.wide is not None
    assert all(sorted(actual[pair]) == sorted(expected[pair]) for pair in actual)
    assert {pair for pair in expected if len(expected[pair]) >= min_reports} <= set(
        actual
    )


def test_wide_report_avoids_pair_explosion(spark):
    items_by_report = {
        "giant": [f"x{i}" for i in range(30_000)],
        "1": ["x1", "x2"],
        "2": ["x2", "x1", "x3"],
    }
    pairs_df = Baskets.collect({"x": make_items_df(spark, items_by_report, "x")}).pairs(
        "x", "x", min_reports=2
    )
    assert_rows_equal(
        pairs_df.groupBy("a", "b").count(),
        [("x1", "x2", 3), ("x1", "x3", 2), ("x2", "x3", 2)],
    )


def test_identical_wide_reports_yield_exact_top_k_without_pair_explosion(
    spark, monkeypatch
):
    size = 20_000
    original_tiled_pairs = baskets._tiled_pairs
    captured_dfs = []
    monkeypatch.setattr(
        baskets,
        "_tiled_pairs",
        lambda *args: captured_dfs.append(original_tiled_pairs(*args))
        or captured_dfs[-1],
    )
    wide_baskets = {
        kind: dict.fromkeys("AB", [f"{kind}{i:05}" for i in range(size)])
        for kind in "xy"
    }
    narrow_baskets = {
        "x": {"1": ["x00007"], "2": ["x00007", "other"]},
        "y": {"1": ["y19999"], "2": ["y19999", "y00003", "a"]},
    }
    report_baskets = Baskets.collect(
        {
            kind: make_items_df(spark, wide_baskets[kind] | narrow_baskets[kind], kind)
            for kind in "xy"
        }
    )

    default_partners = [(f"y{i:05}", 2) for i in range(5)]
    top_partners = dict.fromkeys(wide_baskets["x"]["A"], default_partners)
    top_partners |= {
        "x00007": [("y19999", 4), ("y00003", 3), *default_partners[:3]],
        "other": [("a", 1), ("y00003", 1), ("y19999", 1)],
    }
    expected = [
        (a, *partner, rank)
        for a, partners in top_partners.items()
        for rank, partner in enumerate(partners, 1)
    ]
    assert_rows_equal(report_baskets.top_partners("x", "y", 5), expected)
    assert captured_dfs[0].count() == 2 * size


def test_mines_frequent_itemsets_of_all_sizes_with_severe_counts(spark, narrow_limit):
    rng = random.Random(4)
    items_by_report = {
        str(i): rng.sample("abcdefghij", rng.randrange(6)) for i in range(80)
    }
    items_by_report |= {f"regimen {i}": list("abcdef") for i in range(3)} | {
        "everything": list("abcdefghijklm") * 2
    }
    labels = {report_id: rng.randrange(2) for report_id in items_by_report}
    support_counts = Counter()
    severe_counts = Counter()
    for report_id, items in items_by_report.items():
        subsets = [
            subset
            for size in range(2, 14)
            for subset in combinations(sorted(set(items)), size)
        ]
        support_counts.update(subsets)
        severe_counts.update(subsets * labels[report_id])

    labels_df = create_literal_df(
        spark, list(labels.items()), "report_id string, severe_outcome int"
    )
    itemsets_df = mine_frequent_itemsets(
        Baskets.collect({"x": make_items_df(spark, items_by_report, "x")}, labels_df),
        "x",
        4,
    )
    expected = [
        (list(subset), count, severe_counts[subset])
        for subset, count in support_counts.items()
        if count >= 4
    ]
    assert max(len(subset) for subset, _, _ in expected) == 6
    assert_rows_equal(itemsets_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        severity.drug_pair_severity,
        signals.drug_reaction_signals,
        signals.top_reactions_per_drug,
        signals.reaction_spikes,
        signals.signal_onsets,
    ],
)
def test_jobs_match_reference_sql_with_many_wide_reports(spark, narrow_limit, job):
    assert_matches_sql(
        job(spark, sample_dir("sf0.01")), job.__name__, sample_dir("sf0.01")
    )


def read_item_sets_by_report(data_dir, table, column, predicate=lambda row: True):
    items_by_report = defaultdict(list)
    for row in filter(predicate, read_table_rows(data_dir, table)):
        if row["report_id"] is not None and (
            name := (row[column] or "").strip(" ").upper()
        ):
            items_by_report[row["report_id"]].append(name)
    return items_by_report


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def test_approx_drug_reach_is_within_sketch_error_bounds(spark, data_dir):
    reactions = read_item_sets_by_report(data_dir, "reactions", "pt")
    reports_by_drug = defaultdict(list)
    for report_id, drugs in read_item_sets_by_report(
        data_dir, "drugs", "drug_name"
    ).items():
        for drug in drugs:
            reports_by_drug[drug].append(report_id)

    result = signals.approx_drug_reach(spark, data_dir).collect()
    assert sorted(row.drug for row in result) == sorted(reports_by_drug)
    for drug, row_count, report_estimate, reaction_estimate in result:
        distinct_reaction_count = len(
            {
                reaction
                for report_id in reports_by_drug[drug]
                for reaction in reactions[report_id]
            }
        )
        assert (row_count, report_estimate) == (
            len(reports_by_drug[drug]),
            len(set(reports_by_drug[drug])),
        )
        assert (
            abs(reaction_estimate - distinct_reaction_count)
            <= 0.05 * distinct_reaction_count
        )


def test_heavy_hitters_are_exactly_the_pairs_meeting_frequency_threshold(
    spark, data_dir, narrow_limit
):
    reactions = read_item_sets_by_report(data_dir, "reactions", "pt")
    suspect_drugs = read_item_sets_by_report(
        data_dir, "drugs", "drug_name", lambda row: row["role_cod"] == "PS"
    )
    counts = Counter(
        pair
        for report_id in suspect_drugs
        for pair in product(set(suspect_drugs[report_id]), set(reactions[report_id]))
    )
    total = counts.total()
    expected = [
        (*pair, count) for pair, count in counts.items() if count * 2000 >= total
    ]
    assert_rows_equal(signals.approx_frequent_drug_reactions(spark, data_dir), expected)


def test_drug_without_reactions_has_zero_reaction_estimate_and_no_pairs(
    spark, tmp_path
):
    data_dir = create_data_dir(tmp_path, drugs=[("A", "ALPHAZOL", "PS")])
    assert_rows_equal(
        signals.approx_drug_reach(spark, data_dir), [("ALPHAZOL", 1, 1, 0)]
    )
    assert_rows_equal(signals.approx_frequent_drug_reactions(spark, data_dir), [])

"""Tests for drug spelling groups and ingredient mapping. Drug names and misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casesift.execution import create_literal_df
from casesift.operators.components import connected_components
from casesift.operators.spelling import LONG_NAME_THRESHOLD
from casesift.plans.drugs.names import (
    drug_ingredient_mapping,
    drug_spelling_groups,
    watchlist_misses,
)
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    sample_dir,
    read_table_rows,
)


def one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[mismatch_idx + (len(shorter) == len(longer)) :]
        == longer[mismatch_idx + 1 :]
    )


def brute_force_name_groups(data_dir):
    counts = Counter(
        (row["drug_name"] or "").strip(" ").upper()
        for row in read_table_rows(data_dir, "drugs")
    )
    del counts[""]
    groups = {name: {name} for name in counts}
    for first, second in combinations([name for name in counts if len(name) >= 8], 2):
        if one_edit_apart(first, second):
            merged = groups[first] | groups[second]
            groups |= dict.fromkeys(merged, merged)
    canonical_names = {
        name: min(groups[name], key=lambda other: (-counts[other], other))
        for name in counts
    }
    return [
        (name, counts[name], canonical_names[name], len(groups[name]))
        for name in counts
    ]


def create_drugs_data_dir(path, names):
    return create_data_dir(path, drugs=[(None, name, None) for name in names])


def test_spelling_groups_match_brute_force_on_sample(spark):
    data_dir = sample_dir("sf0.001")
    assert_rows_equal(
        drug_spelling_groups(spark, data_dir), brute_force_name_groups(data_dir)
    )


def test_spelling_groups_handle_chains_cliques_and_long_names(spark, tmp_path):
    rng = random.Random(6)
    names = [
        "".join(rng.choices("AB𝒳", k=rng.choice([7, 8, 8, 9]))) for _ in range(400)
    ]
    names += [f"ALPHAZOL {letter}" for letter in "0123456789éö錠"] + [
        " alphazol 5",
        "",
        " ",
        None,
    ]
    for length in (
        LONG_NAME_THRESHOLD - 1,
        LONG_NAME_THRESHOLD,
        LONG_NAME_THRESHOLD + 1,
        2000,
    ):
        for pos in (0, length // 2 - 1, length // 2, length - 1):
            for edit in ("", "x", "{}x"):
                name = "".join(rng.choices("CDEFG", k=length))
                names += [
                    name,
                    name[:pos] + edit.format(name[pos]) + name[pos + 1 :],
                    f"YY{name[2:]}",
                ]
    data_dir = create_drugs_data_dir(tmp_path, names)
    assert_rows_equal(
        drug_spelling_groups(spark, data_dir), brute_force_name_groups(data_dir)
    )


def test_long_chain_and_star_graph_each_form_one_component(spark, cluster_plans):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(1000, 1000 + leaf) for leaf in range(1, 300)]
        + [(-1, -2)] * 2
    )
    components = connected_components(create_literal_df(spark, edges, "a long, b long"))
    component_stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows_equal(
        component_stats, [(0, 0, 60, 61), (1000, 1000, 1299, 300), (-2, -2, -1, 2)]
    )


@pytest.mark.parametrize("job", [drug_spelling_groups, drug_ingredient_mapping])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_ingredients_are_inferred_from_drugs_table(spark, tmp_path):
    expected = [
        ("ALPHAZOL", "ALPHAZOL", "as_written", 40),
        ("Alphazol 20 mg", "ALPHAZOL", "cleaned", 3),
        ("ALPHAZOL HCL LOT 77D9C2", "ALPHAZOL", "cleaned", 1),
        ("ALPHAZOL/BETAMIDE", "ALPHAZOL", "cleaned", 2),
        ("ALPHAZOL/BETAMIDE", "BETAMIDE", "cleaned", 2),
        ("ZORVEX (ALPHAZOL)", "ALPHAZOL", "brand", 2),
        ("zorvex tablets", "ALPHAZOL", "brand", 9),
        ("ALPAZOL", "ALPHAZOL", "respelled", 2),
        ("ALPAZOLES", "ALPHAZOL", "respelled", 1),
        ("ALPHAAZOL", "ALPHAZOL", "respelled", 1),
        ("ALPHA ZOL", "ALPHAZOL", "respelled", 5),
        ("ALPHAZIL", "ALPHAZIL", "as_written", 1),
        ("ALPHAZOL (SOME MAKER)", "ALPHAZOL", "cleaned", 1),
        ("10 MG", None, "unresolved", 1),
    ]
    name_counts = {name: count for name, _, _, count in expected}
    data_dir = create_drugs_data_dir(tmp_path, [None, *Counter(name_counts).elements()])
    assert_rows_equal(drug_ingredient_mapping(spark, data_dir), expected)


def test_ingredient_mapping_handles_parentheses_labels_quotes_numbers_and_salts(
    spark, tmp_path
):
    long_name = "POLYALPHAZOLBETAMIDEGAMMAVIRDELTAMABEPSILONOL"
    expected = {
        "WARFARIN (COUMADIN)": ["WARFARIN"],
        "COUMADIN": ["WARFARIN"],
        "HEPARIN (THINNEX)": ["HEPARIN"],
        "THINNEX": ["HEPARIN"],
        "DIGOXIN (UNKNOWN)": ["DIGOXIN"],
        "UNKNOWN": [None],
        "HEPARIN (ACME)": ["HEPARIN"],
        "DIGOXIN (ACME)": ["DIGOXIN"],
        "ACME": ["ACME"],
        "PAINEX (IBUPROFEN)": ["IBUPROFEN"],
        "PAINEX": ["IBUPROFEN"],
        "ASPIRIN: 81 MG": ["ASPIRIN"],
        "HEPARIN: LOW DOSE": ["HEPARIN"],
        "STUDY DRUG: HEPARIN": ["HEPARIN"],
        "EPINEPHRINE 1:1000": ["EPINEPHRINE"],
        '"ASPIRIN"': ["ASPIRIN"],
        'HEPARIN "ACME"': ["HEPARIN"],
        "VITAMIN B-6": ["VITAMIN B 6"],
        "VITAMIN B-12": ["VITAMIN B 12"],
        "INTERLEUKIN-2": ["INTERLEUKIN 2"],
        "INTERLEUKIN-11": ["INTERLEUKIN 11"],
        "MORPHINE, SULFATE": ["MORPHINE"],
        "FENTANYL CITRATE": ["FENTANYL"],
        "TRAMADOL W/ACETAMINOPHEN": ["TRAMADOL", "ACETAMINOPHEN"],
        "DIMETHYL FUMARATE": ["DIMETHYL FUMARATE"],
        long_name.replace("GAMMA", "GAMA"): [long_name],
    }
    known_variants = [
        f"{name}{suffix}"
        for name in (long_name, "INTERLEUKIN-1")
        for suffix in ("", " 5 MG", " ORAL")
    ]
    extra_names = (
        ["WARFARIN"] * 12
        + ["HEPARIN"] * 12
        + ["DIGOXIN"] * 2
        + ["PAINEX"] * 30
        + known_variants
    )
    mapping = drug_ingredient_mapping(
        spark, create_drugs_data_dir(tmp_path, [*expected, *extra_names])
    )
    actual = mapping.where(col("drug_name").isin(*expected)).select(
        "drug_name", "ingredient"
    )
    assert_rows_equal(
        actual,
        [
            (name, ingredient)
            for name, ingredients in expected.items()
            for ingredient in ingredients
        ],
    )


def test_ingredient_mapping_reduces_cardinality_without_dropping_names(spark):
    names = {
        row["drug_name"] for row in read_table_rows(sample_dir("sf0.01"), "drugs")
    } - {None}
    mapping = drug_ingredient_mapping(spark, sample_dir("sf0.01")).toPandas()
    assert set(mapping.drug_name) == names
    assert not mapping.duplicated(["drug_name", "ingredient"]).any()
    assert mapping.ingredient.nunique() < len(names) / 2
    assert (mapping[mapping.ingredient.isna()].drug_name.str.strip() == "").all()


def test_watchlist_misses_detects_typos_accents_and_brand_names(spark, tmp_path):
    base_names = ["WARFARIN"] * 9 + [
        "warfarin",
        "WARFARIN 5 MG",
        "THINNEX (WARFARIN)",
        "WARFARIN (COUMADIN)",
        "WARFARON",
    ]
    expected = [
        ("WARARIN", "respelled"),
        ("Wárfarin", "cleaned"),
        ("THINNEX", "brand"),
        ("COUMADIN", "brand"),
    ]
    data_dir = create_drugs_data_dir(
        tmp_path, base_names + [name for name, _ in expected]
    )
    assert_rows_equal(
        watchlist_misses(spark, data_dir),
        [("WARFARIN", name, "WARFARIN", method, 1) for name, method in expected],
    )

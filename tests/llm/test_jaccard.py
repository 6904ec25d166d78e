"""Tests for the similarity join against a brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casesift.execution import create_literal_df
from casesift.llm.count_tree import find_candidate_pairs
from casesift.llm.jaccard import SLICE_WEIGHT, JaccardJoin, drop_near_duplicates
from casesift.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    ]
    similarities = [
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    ]
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(str(threshold))
    ]


def components(sets, links):
    labels = np.arange(len(sets))
    for a, b, _ in links:
        labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return [
        (doc_id, len(shingle_set), int(labels[doc_id]))
        for doc_id, shingle_set in enumerate(sets)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate exact duplicates, borderline near-duplicates, a chain of edits, and texts sharing a passage."""
    rng = random.Random(8)
    base_text = generate_text(rng, 120)
    shared_passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    long_text = generate_text(rng, 70_000)
    numbered_words = [f"w{i}" for i in range(14)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "àéî",
        "ÀÉÎ",
        long_text,
        apply_random_edits(rng, long_text, 500),
        *edit_chain,
    ]
    corpus += [" ".join(numbered_words[:length]) for length in (9, 11, 12, 14)] + [
        generate_text(rng, 40)
    ] * 60
    corpus += [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)
    ]
    corpus += [
        f"{generate_text(rng, rng.randint(1, 30))} {shared_passage}" for _ in range(100)
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "width, threshold, weight",
    [(3, 0.9, SLICE_WEIGHT), (3, 0.9, 15_000), (5, 0.8, 30_000)],
)
def test_join_matches_brute_force_across_slice_weights(
    spark, texts, width, threshold, weight
):
    sets = [shingles(text, width) for text in texts]
    links = brute_force_similar_pairs(sets, threshold)
    assert threshold in {similarity for *_, similarity in links}
    join = JaccardJoin(make_documents(spark, texts), width, threshold, weight)
    assert_rows_equal(join.components(), components(sets, links))

    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert_rows_equal(join.membership(), enumerate(canonical_ids))
    assert_rows_equal(
        join.links(),
        [
            (a, b, similarity)
            for a, b, similarity in links
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_link_counts_include_exact_duplicates_of_each_match(spark, texts):
    texts = texts + texts[:100]
    links = brute_force_similar_pairs([shingles(text, 5) for text in texts], 0.8)
    counts = Counter(doc_id for a, b, _ in links for doc_id in (a, b))
    join = JaccardJoin(make_documents(spark, texts), slice_weight=30_000)
    assert_rows_equal(
        join.link_counts(), [(doc_id, counts[doc_id]) for doc_id in range(len(texts))]
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAB é\n\x1f", max_size=25), min_size=1, max_size=8),
    st.integers(1, 4),
)
def test_shingle_keys_preserve_intersection_sizes(texts, width):
    key_sets = [
        set(keys.tolist())
        for keys in build_shingle_sets(pa.array(texts, pa.string()), width).each()
    ]
    sets = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in key_sets] for b in key_sets] == [
        [len(a & b) for a in sets] for b in sets
    ]


def test_count_tree_candidates_match_brute_force_upper_bound():
    rng = np.random.default_rng(4)
    centres = rng.poisson(rng.uniform(0.5, 30, (25, 1)), (25, 32))
    counts = centres[rng.integers(25, size=400)] + rng.poisson(0.7, (400, 32))
    labels = rng.integers(60, size=400)
    intersection, union = (
        ufunc(counts[:, None], counts).sum(axis=2) for ufunc in (np.minimum, np.maximum)
    )
    expected = (10 * intersection >= 9 * union) & (labels[:, None] != labels)
    assert 0 < expected.mean() < 0.1
    assert np.array_equal(
        find_candidate_pairs(counts, labels, Fraction(9, 10)), expected
    )


def test_upper_bound_uses_group_count_of_shorter_vector():
    vectors = [
        np.array(counts)
        for counts in ([5, 5], [5, 5, 0, 0], [0, 0, 5, 5], [5, 4, 0, 0, 0, 1, 0, 0])
    ]
    candidate_mask = find_candidate_pairs(vectors, np.arange(4), Fraction(9, 10))
    assert np.argwhere(np.triu(candidate_mask)).tolist() == [
        [0, 1],
        [0, 2],
        [0, 3],
        [1, 3],
    ]


def test_deduplication_keeps_one_id_per_component_with_null_and_duplicate_ids(
    spark, cluster_plans
):
    rng = random.Random(9)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    expected_rows = [
        (None, text_a, None),
        (-3, text_a, "a"),
        (-3, text_a, "a"),
        (4, None, None),
        (5, None, "b"),
        (6, "", "b"),
    ]
    expected_rows += [(20, text_c, "b"), (20, apply_random_edits(rng, text_c, 1), "b")]
    duplicate_rows = [
        (7, apply_random_edits(rng, text_a, 1), "a"),
        (7, text_b, "a"),
        (2, apply_random_edits(rng, text_b, 1), None),
        (21, text_c + " x", "b"),
    ]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, expected_rows + duplicate_rows, DOCUMENT_SCHEMA),
        "component_id",
        "size",
        "label",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "source"), expected_rows)


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert join.components().isEmpty() and join.link_counts().isEmpty()

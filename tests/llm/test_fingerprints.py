"""Tests for the algebraic properties of the multiset hash."""

import hashlib
import random
import struct

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from casesift.execution import create_literal_df
from casesift.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    NUM_DIMENSIONS,
    combine_fingerprints,
    delete,
    fingerprint,
    insert,
    estimate_similarity,
)
from casesift.llm.jobs import paragraph_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def plain_fingerprint(text):
    totals = [0] * NUM_DIMENSIONS
    for line in filter(bytes.strip, (text or "").encode().splitlines()):
        hash_values = struct.unpack(
            f"{NUM_DIMENSIONS}b", hashlib.shake_128(line).digest(NUM_DIMENSIONS)
        )
        totals = [total + 2 * value + 1 for total, value in zip(totals, hash_values)]
    return struct.pack(f"<{NUM_DIMENSIONS}i", *totals)


def fingerprint_pairs(spark, pairs):
    pairs_df = create_literal_df(spark, pairs, "first string, second string")
    return pairs_df.withColumns(
        {"a": fingerprint(col("first")), "b": fingerprint(col("second"))}
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "line\n" * 9000,
            generate_text(random.Random(1), 900),
        ],
        [],
    ],
)
def test_fingerprint_is_sum_of_paragraph_hashes(spark, tmp_path, texts):
    with_conflicting_columns(make_documents(spark, texts), "fingerprint").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, fp, hashlib.sha256(fp).hexdigest())
        for doc_id, fp in enumerate(map(plain_fingerprint, texts))
    ]
    assert_rows_equal(paragraph_fingerprints(spark, str(tmp_path)), expected)


def test_fingerprint_ignores_line_order_and_blank_lines_but_counts_duplicates(spark):
    equal_pairs = [("a\nb\nb", "b\r\n\na\nb"), (None, ""), ("", " \n")]
    unequal_pairs = [
        ("a\nb", "a\nb\nb"),
        ("a b", "b a"),
        ("a\nb", "ab"),
        ("a\n" * 256, ""),
    ]
    pairs_df = fingerprint_pairs(spark, equal_pairs + unequal_pairs)
    result_df = pairs_df.select(
        "first",
        "second",
        col("a") == col("b"),
        estimate_similarity(col("a"), col("b")) == 1,
    )
    assert_rows_equal(
        result_df,
        [
            (*pair, pair in equal_pairs, pair in equal_pairs)
            for pair in equal_pairs + unequal_pairs
        ],
    )


def test_incremental_updates_match_full_recomputation(spark):
    rng = random.Random(2)
    pairs_df = fingerprint_pairs(
        spark,
        [
            (generate_text(rng, 500), generate_text(rng, 200)),
            (None, "x"),
            ("x", None),
            ("x", "x"),
        ],
    )
    combined = fingerprint(concat_ws("\n", "second", "first"))
    a = col("a")
    second = col("second")
    invariants = (
        insert(a, second) == combined,
        delete(combined, second) == a,
        insert(delete(a, second), second) == a,
    )
    assert_rows_equal(pairs_df.select(*invariants), [(True, True, True)] * 4)


def test_combine_wraps_on_overflow_and_treats_null_as_empty(spark):
    half_range = lit(struct.pack(f"<{NUM_DIMENSIONS}I", *[2**31] * NUM_DIMENSIONS))
    null = lit(None).cast("binary")
    assert_rows_equal(
        spark.range(1).select(
            combine_fingerprints(half_range, half_range),
            combine_fingerprints(null, half_range) == half_range,
        ),
        [(EMPTY_FINGERPRINT, True)],
    )


def test_estimated_similarity_approximates_paragraph_jaccard(spark):
    lines = [f"paragraph {i}" for i in range(200)]
    shifts = [5, 25, 50, 100]
    pairs_df = fingerprint_pairs(
        spark,
        [
            ("\n".join(lines[:100]), "\n".join(lines[shift : 100 + shift]))
            for shift in shifts
        ],
    )
    estimates = [
        row[0]
        for row in pairs_df.select(estimate_similarity(col("a"), col("b"))).collect()
    ]
    assert estimates == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts], abs=0.12
    )

"""Tests that the shuffle is an invertible permutation determined only by the input rows and the seed."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from casesift.execution import create_literal_df
from casesift.llm.jobs import shuffled_shards
from casesift.llm.sharding import SeededPermutation, assign_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_table_rows,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_invertible(size):
    permutation = SeededPermutation(size, seed=3)
    positions = permutation.position_of(np.arange(size))
    assert (
        sorted(positions) == permutation.row_at(positions).tolist() == list(range(size))
    )


def test_large_permutation_supports_random_access():
    permutation = SeededPermutation(10**18 + 1)
    row_indices = [0, 12345, 10**18]
    assert (
        permutation.row_at(permutation.position_of(row_indices)).tolist() == row_indices
    )
    with pytest.raises(ValueError):
        permutation.position_of([-1])


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    row_indices = np.arange(20_000)
    positions_a, positions_b = (
        SeededPermutation(len(row_indices), seed).position_of(row_indices)
        for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef(
                [row_indices, positions_a, positions_b, np.roll(positions_a, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.03
    )


def test_sample_shard_assignments_and_written_order_match_permutation(spark, tmp_path):
    texts = sorted(
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(sample_dir("sf0.01"), "documents")
    )
    positions = (
        SeededPermutation(len(texts)).position_of(np.arange(len(texts))).tolist()
    )
    expected = [
        (
            doc_id,
            len(text) + 8,
            zlib.crc32(text),
            "rows",
            position % 24,
            position // 24,
            None,
        )
        for (doc_id, text), position in zip(texts, positions)
    ]
    assert_rows_equal(shuffled_shards(spark, sample_dir("sf0.01")), expected)
    assert_rows_equal(
        shuffled_shards(spark, sample_dir("sf0.01"), output_dir=str(tmp_path)), expected
    )
    written_ids = pq.read_table(tmp_path / "shards/shard=5")["doc_id"].to_pylist()
    assert written_ids == [
        row[0] for row in sorted(expected, key=lambda row: row[5]) if row[4] == 5
    ]


def test_null_and_duplicate_keys_get_unique_slots_regardless_of_partitioning(
    spark, cluster_plans
):
    rows = [
        (key, text, None) for key in (None, -5, 7, 7, 2**62) for text in EDGE_CASE_TEXTS
    ]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "shard", "row", "n", "_slice"
    )
    single_partition_df, multi_partition_df = (
        assign_shards(documents_df.repartition(n), 7) for n in (1, 5)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    assert_rows_equal(
        single_partition_df.select("shard", "slot"),
        [(position % 7, position // 7) for position in range(len(rows))],
    )
    output_rows = single_partition_df.select(
        "doc_id", "text", "source", "row", "n", "_slice", "`odd.name`"
    ).collect()
    assert Counter(map(tuple, output_rows)) == Counter(
        row + ("extra",) * 4 for row in rows
    )
    assert assign_shards(documents_df.limit(0), 7).isEmpty()

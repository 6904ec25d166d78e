"""Tests for source mixing: capped targets against an iterative reference, and schedule invariants."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from casesift.execution import create_literal_df
from casesift.llm import selection
from casesift.llm.jobs import source_mixture
from casesift.llm.mixing import add_capped_targets, mix_sources, build_schedule
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_table_rows,
)


def reference_capped_targets(sources):
    capped = set()
    while True:
        remaining_budget = sum(size for size, _ in sources) - sum(
            3 * sources[i][0] for i in capped
        )
        uncapped_weight = sum(
            weight for i, (_, weight) in enumerate(sources) if i not in capped
        )
        targets = [
            (
                3 * size
                if i in capped
                else Fraction(remaining_budget * weight, uncapped_weight)
            )
            for i, (size, weight) in enumerate(sources)
        ]
        if not (
            over_cap := {
                i for i, (size, _) in enumerate(sources) if targets[i] > 3 * size
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 150 + ["Zeta", "éa", None] * 15 + ["tiny"]
    base_rows = [
        (doc_id, "w " * rng.randint(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        base_rows
        + [(1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
        + [(2000, "", "blank")]
    )


def collect_capped_targets(spark, sources, share=1.0):
    rows = [
        (stream, size, float(weight)) for stream, (size, weight) in enumerate(sources)
    ]
    sources_df = create_literal_df(
        spark, rows, "stream long, source_size long, weight double"
    )
    return [
        row.target for row in sorted(add_capped_targets(sources_df, share, 3).collect())
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), max_size=12))
@example([(1, 3), (100, 3), (60, 1), (1000, 1), (0, 2)])
def test_capped_targets_match_iterative_redistribution(spark, sources):
    assert collect_capped_targets(spark, sources) == [
        float(target) for target in reference_capped_targets(sources)
    ]


def test_targets_are_capped_at_epoch_limit_when_budget_exceeds_capacity(spark):
    assert collect_capped_targets(spark, [(10, 1), (100, 0), (5, 2)], share=2.0) == [
        30,
        0,
        15,
    ]
    assert collect_capped_targets(spark, [(10, 1), (20, 0), (10, 3)], share=0.5) == [
        5,
        0,
        15,
    ]
    assert collect_capped_targets(spark, [(10, 0)]) == [0]


@pytest.mark.parametrize("weights", [[], [1, -1], {"web": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(create_literal_df(spark, [], DOCUMENT_SCHEMA), weights)


def test_targets_are_met_when_source_table_is_too_large_to_broadcast(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(selection, "BROADCAST_BYTES", 0)
    source_expr = "IF(id % 3 = 0, NULL, format_string('host%06d', id)) AS source"
    documents_df = spark.range(180_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7) + 1) AS text", source_expr
    )
    mixture = mix_sources(documents_df, [1, 2, 3])
    usage_pdf = mixture.usage().toPandas()

    totals_pdf = usage_pdf.groupby("source", dropna=False)[["size", "taken"]].sum()
    targets = reference_capped_targets(
        [(size, i % 3 + 1) for i, size in enumerate(totals_pdf["size"].tolist())]
    )
    assert len(targets) == 120_001 and totals_pdf["taken"].tolist() == [
        round(target) for target in targets
    ]
    assert (
        mixture.resample(documents_df).count()
        == np.floor(usage_pdf["taken"] / usage_pdf["size"] + 0.5).sum()
    )


@pytest.mark.parametrize("blocks", [[5000, 0, 3000, 1, 1999], [1], [2, 2]])
def test_every_schedule_prefix_approximates_target_proportions(
    spark, cluster_plans, blocks
):
    streams_df = create_literal_df(
        spark, list(enumerate(blocks)), "stream long, blocks long"
    )
    slots_pdf = (
        build_schedule(streams_df, lines_per_run=1000).toPandas().sort_values("slot")
    )
    assert list(slots_pdf.slot) == list(range(sum(blocks)))
    for stream, count in enumerate(blocks):
        assert list(slots_pdf.block[slots_pdf.stream == stream]) == list(range(count))
        assert (
            np.abs(
                (slots_pdf.stream == stream).cumsum()
                - (slots_pdf.slot + 1) * count / sum(blocks)
            ).max()
            < 5
        )


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_each_source_meets_its_target(spark, tmp_path, rows, table):
    if table == "sample":
        rows = [
            (row["doc_id"], row["text"], row["source"])
            for row in read_table_rows(sample_dir("sf0.01"), "documents")
        ]
    rows = [] if table == "empty" else rows
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "size", "target", "name"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    result = source_mixture(spark, str(tmp_path)).collect()

    assert sorted(row[:2] for row in result) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    source_names = sorted(
        {source for *_, source in rows}, key=lambda name: (name is None, name)
    )
    sizes = [
        sum(row.size for row in result if row.source == name) for name in source_names
    ]
    for name, size, target in zip(
        source_names,
        sizes,
        reference_capped_targets([(size, i % 3 + 1) for i, size in enumerate(sizes)]),
    ):
        source_rows = [row for row in result if row.source == name]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == round(target)
        full_epochs = round(target) // max(size, 1)
        assert all(
            full_epochs * row.size <= row.taken <= min(3, full_epochs + 1) * row.size
            for row in source_rows
        )


def test_spans_are_contiguous_and_independent_of_partitioning(
    spark, cluster_plans, rows
):
    documents_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    single_partition_df, multi_partition_df = (
        mix_sources(documents_df.repartition(n), [1, 2], block_size=64).spans
        for n in (1, 4)
    )
    spans = collect_sorted_rows(single_partition_df)
    slot_lengths = Counter()
    doc_offsets = Counter()
    assert spans == collect_sorted_rows(multi_partition_df)
    for slot, offset, _, doc_id, epoch, start, length in sorted(
        spans, key=lambda span: span[:2]
    ):
        assert (offset, start) == (
            slot_lengths[slot],
            doc_offsets[doc_id, epoch],
        ) and length > 0
        slot_lengths[slot] += length
        doc_offsets[doc_id, epoch] += length
    assert (
        sorted(slot_lengths) == list(range(len(slot_lengths)))
        and max(slot_lengths.values()) == 64
    )
    assert sum(length < 64 for length in slot_lengths.values()) <= len(
        {source for *_, source in rows}
    )


def test_resample_replicates_whole_rows_and_drops_unweighted_sources(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d e f", "rare"),
        (3, "", "rare"),
        (4, "w " * 8, "unlisted"),
    ]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "copies", "identity", "row"
    )
    resampled_df = mix_sources(documents_df, {None: 1, "rare": 3}).resample(
        documents_df
    )
    assert resampled_df.columns == documents_df.columns
    assert_rows_equal(
        resampled_df.select("doc_id", "text", "source"), rows[:2] + [rows[2]] * 3
    )


def test_resampled_row_counts_match_rounded_epochs_per_document(spark, rows):
    documents_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    mixture = mix_sources(documents_df, [1, 2, 3], seed=5)
    expected = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mixture.usage().where("size > 0").collect()
    }
    assert Counter(
        row.doc_id for row in mixture.resample(documents_df).collect()
    ) == +Counter(expected)

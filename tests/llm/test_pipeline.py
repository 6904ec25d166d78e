"""Tests that each stage's output propagates to the packed sequences. Injected duplicates and spam are synthetic."""

from collections import Counter

import corpus_pipeline
from casesift.execution import create_literal_df, materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir, read_table_rows

COPY, NEAR_COPY, JUNK = 9001, 9002, 9003


def write_corpus(spark, data_dir, rows):
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "component_id",
        "size",
        "ids",
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    sample_path = sample_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_path, "documents")
    ]
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_path, "labels")
        if row["quality"]
    }
    original_id, text, _ = min(
        row for row in rows if row[0] in high_quality_ids and len(row[1]) > 3000
    )
    rows += [
        (COPY, text, None),
        (NEAR_COPY, f"{text} And one more line.", "new"),
        (JUNK, "WIN!! $$$ " * 200, "new"),
    ]
    rows += [
        (9100 + i, edge_case_text, None)
        for i, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, text, None), rows[5]]
    data_dir = write_corpus(spark, tmp_path, rows)

    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = []
    input_columns = df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = materialize(stage(spark, df, data_dir))
        outputs.append(df.collect())
    filtered, deduplicated, mixed = (
        Counter(row.doc_id for row in output) for output in outputs[:3]
    )

    assert (
        JUNK not in filtered
        and {COPY, NEAR_COPY} <= filtered.keys()
        and len(high_quality_ids - filtered.keys()) <= len(high_quality_ids) / 100
    )
    assert (
        original_id in deduplicated
        and not {COPY, NEAR_COPY} & deduplicated.keys()
        and deduplicated < filtered
    )
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) > 1
    assert all(count <= 3 * deduplicated[doc_id] for doc_id, count in mixed.items())
    words_before_mixing, words_after_mixing = (
        sum(len(split_words(row.text)) for row in output) for output in outputs[1:3]
    )
    assert abs(words_after_mixing - words_before_mixing) < words_before_mixing / 20
    assert Counter(chunk.doc_id for chunk in outputs[3] if chunk.start == 0) == mixed
    assert sum(chunk.length for chunk in outputs[3]) == sum(
        chunk.doc_tokens for chunk in outputs[3] if not chunk.start
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()

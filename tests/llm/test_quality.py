"""Tests for the quality classifier, evaluated on held-out labels. The spam texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from casesift.execution import create_literal_df
from casesift.llm import quality
from casesift.llm.jobs import quality_scores
from casesift.llm.quality import fit_quality_model, fit_isotonic_curve
from casesift.llm.quality_labels import is_held_out, train_quality_classifier
from casesift.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_table_rows,
)

EXAMPLE_SCHEMA = "statistics array<float>, label int"


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
    }
    scores_pdf = quality_scores(spark, sample_dir("sf0.1")).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    test_pdf = (
        scores_pdf.assign(label=scores_pdf.doc_id.map(labels))
        .dropna()
        .query("held_out")
    )
    assert (
        test_pdf[test_pdf.label == 1].predicted.mean() > 0.99
        and test_pdf[test_pdf.label == 0].predicted.mean() < 0.05
    )
    assert np.square(test_pdf.score - test_pdf.label).mean() < 0.01


def test_scores_do_not_depend_on_held_out_labels_or_metadata(spark, tmp_path):
    sample_path = sample_dir("sf0.001")
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    masked_metadata = dict.fromkeys(["lang", "source"], lit("?"))
    for table, overrides in {
        "labels": {"quality": flipped_label},
        "documents": masked_metadata,
    }.items():
        spark.read.parquet(f"{sample_path}/{table}.parquet").withColumns(
            overrides
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)),
        collect_sorted_rows(quality_scores(spark, sample_path)),
    )


def test_distributed_ridge_matches_local_solution_and_learns_circular_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_PARTITION", 300)
    points = np.zeros((1500, len(STATISTICS)), np.float32)
    points[:, :2] = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (np.square(points).sum(axis=1) < 1.4).astype(int)
    rows = list(zip(points.tolist(), labels.tolist()))
    invalid_rows = [(None, 1), (rows[0][0], None), (rows[0][0], 7)]
    train_df = create_literal_df(spark, rows[:1000] + invalid_rows, EXAMPLE_SCHEMA)
    model = fit_quality_model(train_df, waves=20, bandwidth=1.0, ridge=0.1)

    features = model.features(pa.array(points[:1000].tolist()))
    centred_labels = labels[:1000] - labels[:1000].mean()
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        features.T @ centred_labels,
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-7)
    predictions_df = create_literal_df(spark, rows[1000:], EXAMPLE_SCHEMA).select(
        model.probability(col("statistics")), "label"
    )
    assert (
        np.mean([round(score) == label for score, label in predictions_df.collect()])
        > 0.95
    )


def test_isotonic_calibration_pools_adjacent_violators_weighted_by_row_count():
    scores, rates = fit_isotonic_curve(
        [(0.0, 2, 0.0), (0.2, 1, 1.0), (0.6, 3, 1.0), (1.0, 4, 4.0)]
    )
    assert scores == pytest.approx([0, 0.5, 1]) and rates == pytest.approx([0, 0.5, 1])


def test_text_statistics_match_hand_computed_values(spark):
    (values,) = (
        spark.range(1).select(text_statistics(lit("Go 12#\nGo 12#\nthen."))).first()
    )
    actual = dict(zip(STATISTICS, values))
    expected = {
        "upper_case_share": 2 / 19,
        "digit_share": 4 / 19,
        "symbol_share": 2 / 19,
        "short_word_share": 4 / 5,
    }
    expected |= {
        "distinct_word_share": 3 / 5,
        "repeated_pair_share": 1 / 5,
        "repeated_line_share": 6 / 17,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_scores_edge_case_duplicate_and_long_texts_without_truncation(spark):
    model = train_quality_classifier(spark, sample_dir("sf0.01"))
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir("sf0.01"), "labels")
        if row["quality"]
    }
    high_quality_texts = [
        row["text"]
        for row in read_table_rows(sample_dir("sf0.01"), "documents")
        if row["doc_id"] in high_quality_ids
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(high_quality_texts),
        high_quality_texts[0] + " BUY!! NOW$$$" * 20_000,
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts * 2), "score", "statistics"
    )
    scores = [row.score for row in sorted(model.score(documents_df).collect())]
    assert scores[: len(texts)] == scores[len(texts) :] and scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.3 < scores[-2]
    filtered_df = model.keep(documents_df, 0.3)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == sum(
        score >= 0.3 for score in scores
    )
    assert model.score(documents_df.limit(0)).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1], 1.0), ([0, 0, 0], 0.0)])
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    rows = [([float(i)] * len(STATISTICS), label) for i, label in enumerate(labels)]
    model = fit_quality_model(create_literal_df(spark, rows, EXAMPLE_SCHEMA), waves=8)
    assert_rows_equal(
        model.score(
            make_documents(spark, [None, generate_text(random.Random(1), 50)])
        ).select("score"),
        [(score,)] * 2,
    )

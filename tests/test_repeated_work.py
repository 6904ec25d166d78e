"""Tests that expensive steps scale with distinct feature vectors rather than report count, using synthetic data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import desc, lit, xxhash64

from casesift.models import voting
from casesift.models.forest import ForestParams, fit_on_split
from casesift.operators import ranking
from casesift.operators.sampling import split_rows
from casesift.plans.inputs import build_training_split
from casesift.plans.modeling import studies, training
from casesift.streaming.sinks import append_stream
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    reference_average_precision,
    collect_sorted_rows,
)

AGES = (20.0, 35.0, 50.0, 65.0, 80.0)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Create a data directory with 1,000 reports whose features differ only in patient age."""
    return create_data_dir(
        tmp_path_factory.mktemp("ages"),
        reports=[(str(i), date(2024, 1, 1), None, "1", "US") for i in range(1000)],
        patients=[(str(i), "2", AGES[i % 5]) for i in range(1000)],
        outcomes=[(str(i), "HO") for i in range(1000) if i % 7 <= i % 5],
    )


@pytest.fixture
def descents(spark, monkeypatch):
    """Return an accumulator that counts the rows scored by a forest."""
    scored_row_count = spark.sparkContext.accumulator(0)

    def spy_votes(trees, columns, original_votes=voting._votes):
        scored_row_count.add(len(columns[0]))
        return original_votes(trees, columns)

    monkeypatch.setattr(voting, "_votes", spy_votes)
    return scored_row_count


@pytest.fixture
def numbering_steps(monkeypatch, capsys):
    """Record the Exchange and Window plan nodes used to assign row numbers."""
    plan_nodes = []

    def spy_materialize(df, original_materialize=ranking.materialize):
        df.explain()
        plan_nodes.extend(re.findall(r"Exchange|Window", capsys.readouterr().out))
        return original_materialize(df)

    monkeypatch.setattr(ranking, "materialize", spy_materialize)
    return plan_nodes


def test_ranking_uses_single_shuffle(spark, cluster_plans, numbering_steps):
    ranked_df = ranking.with_rank(spark.range(500), [desc("id")], "rank")
    assert_rows_equal(ranked_df, [(i, 500 - i) for i in range(500)])
    assert numbering_steps == ["Exchange"]


def test_backlog_scores_each_feature_vector_once_per_fold(spark, data_dir, descents):
    backlog = training.score_backlog(spark, data_dir).collect()
    assert sorted(row.queue_rank for row in backlog) == list(range(1, 1001))
    assert descents.value == 3 * len(AGES)


def test_ablation_deduplicates_scoring_but_counts_every_report(
    spark, data_dir, descents
):
    full, _ = studies.reporter_type_ablation(spark, data_dir).collect()
    assert descents.value == 2 * len(AGES)
    split = build_training_split(spark, data_dir, 42)
    scored = fit_on_split(split).score(split.test).toPandas()
    assert (full.test_rows, full.baseline) == (200, pytest.approx(scored.label.mean()))
    assert full.average_precision == pytest.approx(
        reference_average_precision(scored.score, scored.label)
    )


def test_split_assigns_each_class_in_hash_order_without_window(
    spark, cluster_plans, numbering_steps
):
    df = spark.range(600).selectExpr(
        "string(id) AS report_id", "int(id % 3 = 0) AS label"
    )
    ordered_rows = df.orderBy(xxhash64(lit(42).cast("long"), "report_id")).collect()
    expected = []
    for label, test_count in ((0, 80), (1, 40)):
        class_rows = [row for row in ordered_rows if row.label == label]
        expected += [(*row, "test", None) for row in class_rows[:test_count]]
        expected += [
            (*row, "train", position % 3)
            for position, row in enumerate(class_rows[test_count:])
        ]
    assert_rows_equal(split_rows(df, 42).rows, expected)
    assert numbering_steps == ["Exchange"]


def test_duplicate_feature_vectors_in_micro_batch_are_scored_once(
    spark, data_dir, descents, tmp_path
):
    split = build_training_split(spark, data_dir, 42)
    model = fit_on_split(split, ForestParams(trees=4))
    split.test.coalesce(1).write.parquet(f"{tmp_path}/arrivals")
    stream_df = spark.readStream.schema(split.test.schema).parquet(
        f"{tmp_path}/arrivals"
    )
    scored_df = append_stream(model.score(stream_df), str(tmp_path), "scores", None)
    assert descents.value == len(AGES)
    assert_rows_equal(scored_df, collect_sorted_rows(model.score(split.test)))


def test_holdout_scores_are_not_recomputed_on_read(spark, data_dir, descents):
    holdout_df = training.forest_holdout_scores(spark, data_dir)
    assert (
        len(holdout_df.collect()) == 1000
        and holdout_df.where("score IS NOT NULL").count() == 200
    )
    assert descents.value == len(AGES)


def test_risk_surface_grid_is_scored_on_all_cores(spark, data_dir, monkeypatch):
    batch_count = spark.sparkContext.accumulator(0)

    def spy_votes(trees, columns, original_votes=voting._votes):
        batch_count.add(1)
        return original_votes(trees, columns)

    monkeypatch.setattr(voting, "_votes", spy_votes)
    assert [
        row.test_rows for row in studies.risk_surface(spark, data_dir).collect()
    ] == [200] * 55
    assert batch_count.value == spark.sparkContext.defaultParallelism

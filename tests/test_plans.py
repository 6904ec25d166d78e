"""Tests for physical plan properties that matter at scale but do not show up in results on small inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from casesift import paths
from casesift.errors import JobError
from casesift.execution import materialize, get_checkpoint_dir, temporary_intermediates
from casesift.frames import lookup_join
from casesift.operators.staging import create_table_source
from casesift.plans.cohort import jobs as cohort
from casesift.plans.ingestion.jobs import (
    merge_feed_into_tables,
    rebuild_from_archives,
    report_file_scan,
)
from casesift.plans.inputs import read_feature_matrix
from casesift.plans.quality.jobs import cast_failures
from casesift.plans.triage.jobs import monthly_triage_queues
from casesift.sources.folders import Folder
from casesift.sources.report_files import StagingArea
from casesift.sources.tables import publish_tables, read_case_tables, read_table
from casesift.streaming.intake import stream_latest_reports
from tests.support import assert_matches_sql, sample_dir


@pytest.fixture
def plan_of(capsys, settings):
    def explain(df):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_feature_matrix_joins_reuse_aggregation_shuffles(spark, cluster_plans, plan_of):
    plan = plan_of(read_feature_matrix(spark, sample_dir("sf0.001")))
    shuffle_keys = sorted(
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    )
    assert shuffle_keys == ["report_id"] * 4 + ["report_id, drug_name"]
    assert "Broadcast" not in plan and "Python" not in plan


def test_feature_matrix_from_bucketed_tables_avoids_shuffle(
    spark, odd_dir, cluster_plans, plan_of
):
    matrix_df = read_feature_matrix(
        spark,
        publish_tables(spark, read_case_tables(spark, odd_dir), "bucketed", buckets=3),
    )
    assert "Exchange" not in plan_of(matrix_df)
    assert_matches_sql(matrix_df, "build_feature_matrix", odd_dir)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(cohort.design_matrix(spark, sample_dir("sf0.001")))
    assert (
        "LessThanOrEqual(patient_age,120.0)" in plan
        and "In(outcome_code, [DE,HO,LT])" in plan
    )
    assert "reporter_country" not in plan


def test_selecting_only_label_skips_drugs_scan(spark, plan_of):
    assert "drugs.parquet" not in plan_of(
        cohort.design_matrix(spark, sample_dir("sf0.001")).select("label")
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, plan_of):
    assert plan_of(cast_failures(spark, sample_dir("sf0.001"))).count("from_json") == 2
    scan_plan = plan_of(report_file_scan(spark, sample_dir("sf0.001")))
    assert not any(
        "Filter" in line and "from_json" in line for line in scan_plan.splitlines()
    )


def test_archive_bytes_are_shuffled_only_once(spark, odd_dir, cluster_plans, plan_of):
    archives_df = read_table(spark, odd_dir, "archives")
    plan = plan_of(
        create_table_source(archives_df).fetch(materialize(archives_df.select("url")))
    )
    assert plan[: plan.index("archives.parquet")].count("Exchange") == 1


def test_file_readers_skip_subdirectories_and_avoid_shuffle_joins(
    spark, odd_dir, cluster_plans, plan_of, tmp_path, monkeypatch
):
    original_entries = Folder.entries

    def list_top_level_only(folder, subfolder, deep):
        if subfolder or deep:
            raise PermissionError(subfolder)
        return original_entries(folder, subfolder, deep)

    monkeypatch.setattr(Folder, "entries", list_top_level_only)
    (tmp_path / "old").mkdir()
    (tmp_path / "new.json").write_text("{}")
    staging_area = StagingArea(spark, odd_dir, str(tmp_path))
    assert "Join" not in plan_of(staging_area.report_files())
    (tmp_path / "f1.json").write_text("{}")
    assert re.findall(r"\w*Join", plan_of(staging_area.report_files())) == [
        "BroadcastHashJoin"
    ]


@pytest.mark.parametrize(
    "job", [rebuild_from_archives, merge_feed_into_tables, stream_latest_reports]
)
def test_jobs_returning_output_tables_clean_up_intermediates(spark, odd_dir, job):
    def list_intermediates():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob(
                "*/intermediate-*"
            )
        )

    before = list_intermediates()
    assert job(spark, odd_dir).collect() and list_intermediates() == before


def test_window_group_limit_applies_before_shuffle(spark, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(monthly_triage_queues(spark, sample_dir("sf0.001"))),
    )


def test_lookup_join_splits_skewed_partition(spark, cluster_plans, settings, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 50 > 0, 0, id)")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_temporary_intermediates_removes_only_tables_created_in_context(spark):
    (existing_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with temporary_intermediates(spark):
        (temp_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert paths.qualify_path(spark, temp_file).startswith(
        paths.qualify_path(spark, get_checkpoint_dir(spark))
    )
    assert paths.exists(spark, existing_file) and not paths.exists(spark, temp_file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

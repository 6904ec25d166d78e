"""Task size must stay bounded as the input tables grow."""

from casesift import execution
from casesift.plans.cohort.jobs import drug_burden
from tests.support import assert_matches_sql, create_data_dir


def test_aggregation_task_count_scales_with_drug_rows(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "GROUPED_TASK_ROWS", 100)
    monkeypatch.setattr(execution, "GROUPED_TASK_BYTES", "1")
    data_dir = create_data_dir(
        tmp_path, drugs=[(str(i // 2), f"drug {i % 7}", "PS") for i in range(2000)]
    )
    with settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}):
        burden_df = drug_burden(spark, data_dir)
    assert len(burden_df.inputFiles()) == 20
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_matches_sql(burden_df, "drug_burden", data_dir)

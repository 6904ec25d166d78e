"""Tests that an incremental feature matrix refresh matches a full rebuild, regardless of how the feed is applied."""

import pytest

from casesift.plans.cohort import jobs as cohort
from casesift.plans.ingestion.jobs import merge_feed_into_tables
from tests.support import write_parquet_part, assert_matches_sql, read_table_rows


def test_refresh_matches_rebuild_after_out_of_order_batches_failure_and_replay(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = sorted(
        read_table_rows(odd_dir, "report_feed"), key=lambda row: row["arrived_at"]
    )
    write_parquet_part(tmp_path / "late", "report_feed", feed[len(feed) // 2 :])
    write_parquet_part(tmp_path / "early", "report_feed", feed[: len(feed) // 2])
    cohort.build_feature_matrix(spark, odd_dir, output_dir=f"{tmp_path}/matrix")

    def refresh(batch_name):
        dirs = {
            "feed_dir": f"{tmp_path}/{batch_name}",
            "matrix_dir": f"{tmp_path}/matrix",
        }
        return cohort.refresh_feature_matrix(spark, f"{tmp_path}/no tables", **dirs)

    def interrupt_write(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cohort, "write_table", interrupt_write)
        refresh("late")
    refresh("late")
    merge_feed_into_tables(spark, odd_dir, output_dir=f"{tmp_path}/merged")
    for _ in ("once", "again"):
        assert_matches_sql(refresh("early"), "refresh_feature_matrix", odd_dir)
        refreshed_df = spark.read.parquet(
            f"{tmp_path}/matrix/refreshed/model_features.parquet"
        )
        assert_matches_sql(refreshed_df, "build_feature_matrix", f"{tmp_path}/merged")

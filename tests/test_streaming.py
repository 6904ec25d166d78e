"""Streaming jobs must produce the same tables as a single batch run, across micro-batches, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casesift.errors import MissingInputError
from casesift.execution import create_literal_df
from casesift.streaming import intake, monitors, sinks
from casesift.streaming.sinks import AppendTable, SummaryTable, UpsertTable
from tests.support import (
    write_parquet_part,
    assert_matches_sql,
    assert_rows_equal,
    parse_utc_timestamp,
    make_raw_file_row,
    make_report_json,
    collect_sorted_rows,
    read_table_rows,
)

JOBS = {
    intake.stream_file_ingestion: "raw_files",
    intake.stream_normalize_feed: "report_feed",
    intake.stream_features_on_arrival: "report_feed",
    intake.stream_latest_reports: "report_feed",
    monitors.stream_daily_intake: "report_feed",
    monitors.stream_watchlist_monitor: "report_feed",
    monitors.stream_triage_queue: "risk_scores",
    monitors.stream_alert_quality: "risk_scores",
}


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between writing the batch and committing it."""
    (commits_dir,) = Path(output_dir).glob("checkpoints/*/commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("job, table", JOBS.items())
def test_stream_matches_sql_after_replay_and_restart(
    spark, odd_dir, tmp_path, job, table
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    rows = read_table_rows(odd_dir, table)
    write_parquet_part(data_dir, "outcomes", read_table_rows(odd_dir, "outcomes"))
    write_parquet_part(data_dir, table, rows[0::3])
    write_parquet_part(data_dir, table, rows[1::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir, files_per_batch=1),
        job.__name__,
        data_dir,
    )

    delete_checkpoint_commit(output_dir, 1)
    write_parquet_part(data_dir, table, rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir, files_per_batch=1),
        job.__name__,
        odd_dir,
    )


def test_files_are_ingested_exactly_once_after_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw_files"
    (raw_dir / "old").mkdir(parents=True)
    document = make_report_json({"safetyreportid": "A", "patient": {"drug": {}}})
    for path, content in {
        "a.json": document,
        "cut.json": document[:-1],
        "old/b.json": document,
        "c.tmp": "",
    }.items():
        (raw_dir / path).write_text(content)

    def ingest():
        return intake.stream_file_ingestion(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )

    original_write = AppendTable.write

    def fail_on_drugs(table, df, batch_id):
        if table.path.endswith("drugs"):
            raise OSError("storage unavailable")
        original_write(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write", fail_on_drugs)
        ingest()

    (raw_dir / "late.json").write_text(document)
    expected = [
        ("a.json", "ok", 1, 1, 1, 0, 0),
        ("late.json", "ok", 1, 1, 1, 0, 0),
        ("cut.json", "corrupt", *[0] * 5),
    ]
    assert_rows_equal(ingest(), expected)
    output_files = set(Path(tmp_path, "out").rglob("*.parquet"))
    assert_rows_equal(ingest(), expected)
    assert set(Path(tmp_path, "out").rglob("*.parquet")) == output_files


def test_ingestion_deduplicates_paths_across_json_and_parquet_sources(spark, tmp_path):
    one_report_json, two_reports_json = (
        make_report_json(*[{"safetyreportid": "A"}] * count) for count in (1, 2)
    )

    def ingest(paths_in_parquet, paths_on_disk):
        write_parquet_part(
            tmp_path,
            "raw_files",
            [make_raw_file_row(path, one_report_json) for path in paths_in_parquet],
        )
        for path in paths_on_disk:
            (tmp_path / "raw_files").mkdir(exist_ok=True)
            (tmp_path / "raw_files" / path).write_text(two_reports_json)
        result = intake.stream_file_ingestion(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return result.select("path", "report_rows")

    assert_rows_equal(ingest(["a.json"], []), [("a.json", 1)])
    expected = [("a.json", 1), ("b.json", 1), ("both.json", 2), ("_c:1.json", 2)]
    assert_rows_equal(
        ingest(["b.json", "both.json"], ["a.json", "both.json", "_c:1.json"]), expected
    )
    assert_rows_equal(ingest(["_c:1.json"], []), expected)


def test_outcomes_are_read_once_for_all_batches(spark, tmp_path, monkeypatch):
    write_parquet_part(tmp_path, "outcomes", [("A", "DE"), ("B", "HO")])
    for report_id in "AB":
        write_parquet_part(
            tmp_path,
            "risk_scores",
            [(report_id, parse_utc_timestamp("2026-01-01"), 0.9)],
        )
    original_write = SummaryTable.write

    def corrupt_outcomes_and_write(*args):
        (tmp_path / "outcomes.parquet/part-00001.parquet").write_text("made-up damage")
        original_write(*args)

    monkeypatch.setattr(SummaryTable, "write", corrupt_outcomes_and_write)
    assert (
        monitors.stream_alert_quality(spark, str(tmp_path), files_per_batch=1)
        .first()
        .positives
        == 2
    )


def test_append_table_raises_on_missing_batch(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).write(spark.range(2), 1)
    with pytest.raises(MissingInputError, match="must not expire"):
        AppendTable(spark, str(tmp_path)).read()


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "report_feed.parquet").mkdir()
    assert intake.stream_latest_reports(spark, str(tmp_path)).isEmpty()


def test_upsert_keeps_latest_row_across_snapshots_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    batches = [[("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)], []]
    batch_dfs = [
        create_literal_df(spark, rows, "key string, value int") for rows in batches
    ]
    table = UpsertTable(
        spark, str(tmp_path), ["key"], snapshot_every=2, schema=batch_dfs[0].schema
    )
    expected = {}
    for batch_id, rows in enumerate(batches):
        (tmp_path / f"batch={batch_id}").mkdir()
        assert_rows_equal(table.read(), expected.items())
        table.write(batch_dfs[batch_id], batch_id)
        expected |= dict(rows)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/batch=4"), expected.items())


def test_batch_is_readable_when_success_markers_are_disabled(spark, settings, tmp_path):
    with settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        AppendTable(spark, str(tmp_path)).write(spark.range(2), 0)
    assert_rows_equal(AppendTable(spark, str(tmp_path)).read(), [(0,), (1,)])


def test_running_stream_publishes_each_batch_to_concurrent_readers(spark, tmp_path):
    def wait_for_queue(expected):
        table = SummaryTable(spark, f"{tmp_path}/out/queue")
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not future.done():
            with suppress(MissingInputError):
                if (
                    collect_sorted_rows(table.read().select("queue_rank", "report_id"))
                    == expected
                ):
                    return
            time.sleep(0.2)
        pytest.fail(f"the queue never became {expected}")

    write_parquet_part(
        tmp_path, "risk_scores", [("A", parse_utc_timestamp("2026-01-01"), 0.5)]
    )
    with ThreadPoolExecutor(1) as pool:
        options = {"output_dir": f"{tmp_path}/out", "interval": "200 milliseconds"}
        future = pool.submit(
            monitors.stream_triage_queue, spark, str(tmp_path), **options
        )
        try:
            wait_for_queue([(1, "A")])
            write_parquet_part(
                tmp_path, "risk_scores", [("B", parse_utc_timestamp("2026-01-02"), 0.9)]
            )
            wait_for_queue([(1, "B"), (2, "A")])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2


def test_latest_reports_stream_matches_sql_after_snapshot(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "UpsertTable", partial(UpsertTable, snapshot_every=2))
    for start in range(4):
        write_parquet_part(
            tmp_path, "report_feed", read_table_rows(odd_dir, "report_feed")[start::4]
        )
    latest_df = intake.stream_latest_reports(spark, str(tmp_path), files_per_batch=1)
    assert_matches_sql(latest_df, "stream_latest_reports", odd_dir)


def test_stream_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    monitors.stream_daily_intake(spark, empty_dir)
    assert spark.conf.getAll == original_conf

"""Test that compacting an append table merges its batch files without changing its rows."""

import time
from concurrent.futures import ThreadPoolExecutor

from casesift.streaming.sinks import AppendTable, append_stream
from casesift.streaming.sources import stream_scores
from tests.support import write_parquet_part, assert_rows_equal, parse_utc_timestamp


def append(table, batch_ids):
    for batch_id in batch_ids:
        table.write(table.spark.range(2 * batch_id, 2 * batch_id + 2), batch_id)


def test_compacted_batches_are_read_only_from_merged_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "scores"))
    assert table.compact() == range(0)
    append(table, range(3))
    assert table.compact() == table.compact() == range(2)

    # Replay the latest batch to simulate a stream restart.
    append(table, range(2, 5))
    assert table.compact() == range(4)
    assert_rows_equal(table.read(), [(i,) for i in range(10)])
    input_dirs = [path.split("/")[-2] for path in table.read().inputFiles()]
    assert sorted(
        name.rsplit("-", 1)[0] for name in input_dirs if name != "batch=4"
    ) == ["merged=0-1", "merged=2-3"]


def test_interrupted_compaction_is_ignored_and_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    append(table, range(3))
    # Simulate a truncated file left by an interrupted compaction.
    (tmp_path / "merged=0-1-0").mkdir()
    (tmp_path / "merged=0-1-0" / "part-0.parquet").write_bytes(b"PAR1")
    assert_rows_equal(table.read(), [(i,) for i in range(6)])
    assert table.compact() == range(2)
    assert_rows_equal(table.read(), [(i,) for i in range(6)])


def test_compaction_during_streaming_does_not_drop_or_duplicate_rows(spark, tmp_path):
    for i in range(6):
        write_parquet_part(
            tmp_path, "risk_scores", [(str(i), parse_utc_timestamp("2026-01-01"), 0.5)]
        )
    stream_df = stream_scores(spark, str(tmp_path), files_per_batch=1).select(
        "report_id"
    )
    table = AppendTable(spark, f"{tmp_path}/out/ids")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            append_stream, stream_df, f"{tmp_path}/out", "ids", "200 milliseconds"
        )
        try:
            while table.compact() != range(5):
                assert time.monotonic() < deadline and not stream_future.done()
                time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(table.read(), [(str(i),) for i in range(6)])

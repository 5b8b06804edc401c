"""Streams reach the same final state regardless of batching, ordering, duplicates and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from codelattice.model import ERRORS, METADATA, NODES
from codelattice.sources.filesystem import Folder
from codelattice.sources.message_log import LogDump, get_output_log
from codelattice.sources.tables import SCHEMAS, stream_files
from codelattice.sql import expand_sql
from codelattice.streaming import monitors
from codelattice.streaming.incremental import IncrementalParser
from codelattice.streaming.recovery import AuditedMetadataSink, simulate_restart
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    at,
    collect,
    make_message,
    parametrize_jobs,
    select_columns,
    query_duckdb,
)


def append_table_file(data_dir: Path, rows, table_name="topic_log"):
    """Append rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def fail_before_commit(consumer_cls):
    """Return a consumer subclass that raises after writing a batch, before committing it."""

    class FailingConsumer(consumer_cls):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    return FailingConsumer


def assert_distinct_events(rows, data_dir):
    events_sql = expand_sql(
        "FROM ({{operators/log_events.sql}}) WHERE id IS NOT NULL AND event_time IS NOT NULL"
    )
    expected_keys = query_duckdb(
        data_dir, f"SELECT DISTINCT topic, id, event_time {events_sql}"
    )
    assert_same_rows(select_columns(rows, "topic", "id", "event_time"), expected_keys)
    messages = query_duckdb(
        data_dir, f"SELECT topic, id, event_time, msg_offset {events_sql}"
    )
    assert {tuple(row.values()) for row in rows} <= {
        tuple(row.values()) for row in messages
    }


@parametrize_jobs(monitors.stream_distinct_events)
def test_distinct_events(result):
    assert_distinct_events(result.rows, result.data_dir)


def test_batch_retry_is_idempotent(spark, folder, tmp_path):
    log = LogDump(spark, str(tmp_path), batch_bytes=1)
    for offset in range(2):
        append_table_file(
            tmp_path,
            [
                make_message(
                    METADATA, offset, {"file_path": "a.py", "sha256": str(offset)}
                )
            ],
        )
    for consumer_cls in (AuditedMetadataSink, monitors.TopicThroughput):
        with pytest.raises(StreamingQueryException):
            fail_before_commit(consumer_cls)(folder).catch_up(log)
        assert consumer_cls(folder).committed_batch() == -1
        assert consumer_cls(folder).catch_up(log).committed_batch() == 1

    sink = AuditedMetadataSink(folder)
    assert [row.sha256 for row in sink.documents.read().collect()] == ["1"]
    assert sorted(sink.consumed.read().collect()) == [("a.py", 0, 1), ("a.py", 1, 1)]
    assert monitors.TopicThroughput(folder).read().first().deliveries == 2


def test_monitor_uses_rocksdb_state_store_in_new_session(spark, tmp_path):
    session = spark.newSession()
    append_table_file(
        tmp_path, [make_message(NODES, 0, {"id": "a", "event_time": at()})]
    )
    monitor = monitors.DistinctEvents(Folder(session, str(tmp_path)))
    query = monitor.start(LogDump(session, str(tmp_path)))
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_error_merges_adjacent_bursts(spark, folder, tmp_path):
    def ingest_and_get_burst_sizes(*seconds):
        errors = [
            {"file_path": "a.py", "occurred_at": at(second)} for second in seconds
        ]
        append_table_file(
            tmp_path,
            [make_message(ERRORS, int(s), error) for s, error in zip(seconds, errors)],
        )
        bursts_df = (
            monitors.ErrorBursts(folder).catch_up(LogDump(spark, str(tmp_path))).read()
        )
        return [row.failures for row in bursts_df.orderBy("burst_start").collect()]

    assert ingest_and_get_burst_sizes(0, 1200, 1800.000001) == [1, 1, 1]
    assert ingest_and_get_burst_sizes(600) == [3, 1]


def test_simulate_restart_reports_both_runs(spark, folder):
    def make_log_df(*events):
        messages = [
            make_message(METADATA, offset, {"file_path": path, "sha256": str(offset)})
            for offset, path in events
        ]
        return spark.createDataFrame(make_arrow_table("topic_log", messages))

    before_df = make_log_df((5, "a"), (5, "a"), (1, "b"))
    after_df = make_log_df((2, "a"), (3, "b"), (4, "c"))
    report_df = simulate_restart(before_df, after_df, folder)
    assert sorted(report_df.drop("processed_at").collect()) == [
        ("a", 2, 1, "5", "5"),
        ("b", 1, 1, "1", "3"),
        ("c", 0, 1, None, "4"),
    ]


def test_late_and_duplicate_edits_are_not_published_or_stored(spark, folder, tmp_path):
    def make_edit(edit_id, path, second, content):
        return {
            "edit_id": edit_id,
            "file_path": path,
            "edited_at": at(second),
            "content": content,
        }

    parser = IncrementalParser(folder, get_output_log(folder))
    first_batch = [
        make_edit(1, "a.py", 10, b"x = 1"),
        make_edit(2, "b.py", 10, b""),
        make_edit(3, "c.py", 10, None),
    ]
    late_edit = make_edit(4, "a.py", 5, b"(")
    duplicate_edit = first_batch[0]
    second_batch = [
        duplicate_edit,
        late_edit,
        make_edit(5, "b.py", 10, None),
        make_edit(6, "c.py", 11, b"("),
    ]
    edits_path = f"{tmp_path}/file_edits.parquet"
    for edits in (first_batch, second_batch):
        append_table_file(tmp_path, edits, "file_edits")
        parser.catch_up(stream_files(spark, edits_path, SCHEMAS["file_edits"]))

    assert sorted(
        parser.files.read().select("edit_id", "status", "nodes").collect()
    ) == [
        (1, "SUCCESS", 5),
        (5, "DELETED", 0),
        (6, "FAILED", 0),
    ]
    message_counts_df = parser.log.read().groupBy("origin_file").count()
    assert sorted(message_counts_df.collect()) == [
        ("a.py", 12),
        ("b.py", 2),
        ("c.py", 1),
    ]

"""Tests for folders, snapshots, keyed tables and message logs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from codelattice.model import EDGES, METADATA, NODES
from codelattice.plans.log.topics import get_offset_ranges
from codelattice.session import get_shared_folder
from codelattice.sources.filesystem import scratch_folder
from codelattice.sources.message_log import (
    FolderLog,
    KafkaLog,
    from_kafka_records,
    to_kafka_records,
)
from codelattice.sources.snapshots import read_snapshot, write_snapshot
from codelattice.sources.tables import LOG_COLUMNS
from tests.support.brute_force import digest


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "build" / "root 100%"
    files = {
        "__init__.py": b"",
        ".hidden/_a.py": b"\xff\x00",
        'odd, "name"/50%25+数据[1].py': b"x = 1\r\n",
        "folder.py/a/b/c/d/e.py": b"deep",
    }
    for path, content in {**files, "b.PY": b"", "c.pyi": b""}.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "broken.py").symlink_to("nowhere")
    (root / "loop").symlink_to(root)
    return root, {**files, "broken.py": None}


def test_failed_write_preserves_previous_snapshot(spark, folder):
    write_snapshot(spark.range(3), folder)
    with pytest.raises(PySparkException):
        write_snapshot(
            spark.range(9).selectExpr("if(id = 8, raise_error('x'), id) AS id"), folder
        )
    assert read_snapshot(folder, "id bigint").count() == 3


def test_scratch_folder_is_created_under_shared_folder_and_cleaned_up(spark):
    with scratch_folder(spark) as scratch:
        assert scratch.path.startswith(get_shared_folder(spark))
        assert scratch.stage(spark.range(2)).count() == 2
    assert scratch.names() == []


def test_folder_log_assigns_contiguous_offsets_per_partition(spark, folder):
    def make_messages(value):
        topic_expr = f"if(id % 3 = 0, '{NODES}', '{EDGES}') AS topic"
        columns = (
            "string(id) AS msg_key",
            f"'{value}' AS msg_value",
            "'a.py' AS origin_file",
        )
        return spark.range(900).selectExpr(topic_expr, *columns)

    log = FolderLog(folder, partitions=4)
    log.append(make_messages("first"))
    for _ in range(2):
        log.append(make_messages("nothing").limit(0))
    log.append(make_messages("second"))

    ranges = get_offset_ranges(log.read()).collect()
    assert (
        len(ranges) == 8
        and sum(row.present for row in ranges) == log.read().count() == 1800
    )
    assert all(row.begin_offset == 0 and row.messages == row.present for row in ranges)
    offsets_df = (
        log.read()
        .groupBy("msg_key", "partition_id")
        .pivot("msg_value")
        .max("msg_offset")
    )
    assert offsets_df.filter("first < second").count() == 900


def test_messages_round_trip_through_kafka_records(spark):
    schema = "topic string, msg_key string, msg_value string, origin_file string"
    sent_df = spark.createDataFrame(
        [(NODES, "é", "{}", "数据.py"), (EDGES, None, None, None)], schema
    )
    kafka_df = to_kafka_records(sent_df).selectExpr(
        *("topic", "binary(key) AS key", "binary(value) AS value", "headers"),
        *("0 AS partition", "7L AS offset", "now() AS timestamp"),
    )
    received_df = from_kafka_records(kafka_df)
    assert received_df.columns == LOG_COLUMNS
    assert received_df.select(sent_df.columns).collect() == sent_df.collect()


def test_kafka_log_sends_metadata_last(spark):
    sent_topics = []

    class RecordingLog(KafkaLog):
        def send(self, records):
            sent_topics.append({row.topic for row in records.collect()})

    rows = [(topic, "key", "{}", "a.py") for topic in (METADATA, NODES, EDGES)]
    messages_df = spark.createDataFrame(
        rows, ["topic", "msg_key", "msg_value", "origin_file"]
    )
    RecordingLog(spark, "broker.invalid:9092").append(messages_df)
    assert sent_topics == [{NODES, EDGES}, {METADATA}]


def test_kafka_source_reads_from_earliest_and_skips_expired_offsets(spark):
    options = KafkaLog(spark, "broker.invalid:9092").source_options([METADATA])
    expected = {
        "subscribe": METADATA,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert options.items() >= expected.items()

"""Topic inspection and maintenance: offset ranges, gaps, message samples and log compaction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.json_values import is_present, with_json_object
from codelattice.model import EDGES, LOG_ORDER, METADATA, NODES, PARTITION_KEYS, TOPICS
from codelattice.operators.keyed import (
    broadcast_if_small,
    latest_per_key,
    with_expected_rows,
)
from codelattice.operators.messages import select_events
from codelattice.operators.offsets import covered_offsets, partial_message_counts
from codelattice.operators.sequences import with_neighbours
from codelattice.session import checkpoint_with_count
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.message_log import LogDump, LogSource
from codelattice.sources.snapshots import write_snapshot
from codelattice.sources.tables import LOG_COLUMNS, read_payloads, read_table

logger = logging.getLogger(__name__)

SAMPLED_TOPICS = (NODES, EDGES, METADATA)
MANDATORY_FIELDS = ("schema_version", "event_time")


def find_missing_topics(log: LogSource) -> list[str]:
    """Return the topics required by the parser that the broker does not list."""
    listed_topics = log.listed_topics()
    return [topic for topic in TOPICS if topic not in listed_topics]


def get_offset_ranges(log: DataFrame) -> DataFrame:
    """Return the offset range and ``present`` message count of each non-empty partition."""
    return (
        partial_message_counts(log)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.expr("min(first_offset) AS begin_offset"),
            F.expr("max(last_offset) + 1 AS end_offset"),
            F.expr("max(last_offset) + 1 - min(first_offset) AS messages"),
            F.expr("sum(messages) AS present"),
        )
    )


def verify_topic_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of the offsets of every declared or non-empty partition.

    ``messages`` is the count implied by the offset range and ``present`` is the actual count.
    Logs an error for each required topic that the broker does not list.
    """
    broker_topics = read_table(spark, data_dir, "broker_topics")
    for topic in find_missing_topics(LogDump(spark, data_dir)):
        logger.error("the broker does not list the required topic %s", topic)
    declared_partitions = broker_topics.filter("num_partitions > 0").selectExpr(
        "topic",
        "explode(sequence(0, num_partitions - 1)) AS partition_id",
        "true AS declared",
    )
    report = (
        get_offset_ranges(read_table(spark, data_dir, "topic_log"))
        .join(declared_partitions, list(PARTITION_KEYS), "full")
        .fillna(0)
        .fillna(False)
        .withColumn("required", F.col("topic").isin(*TOPICS))
    )
    return write_snapshot(
        report, resolve_output_folder(spark, output_dir) / "topic_offsets", "csv"
    )


def with_mandatory_fields(messages: DataFrame) -> DataFrame:
    """Add ``has_schema_version`` and ``has_event_time`` flags, true for any non-null JSON value."""
    parsed = with_json_object(messages, F.col("msg_value"), MANDATORY_FIELDS, "payload")
    flags = {
        f"has_{name}": is_present(F.col(f"payload.{name}")) for name in MANDATORY_FIELDS
    }
    return parsed.withColumns(flags).drop("payload")


def get_first_messages(log: DataFrame) -> DataFrame:
    """Return the first message of each sampled topic, with flags for the mandatory fields.

    The three positions are collected first so that only the matching row groups are fully read.
    """
    positions = (
        log.filter(F.col("topic").isin(*SAMPLED_TOPICS))
        .groupBy(*PARTITION_KEYS)
        .agg(F.min("msg_offset").alias("msg_offset"))
        .groupBy("topic")
        .agg(F.min("partition_id"), F.min_by("msg_offset", "partition_id"))
        .collect()
    )
    predicate = " OR ".join(
        f"topic = '{topic}' AND partition_id = {partition} AND msg_offset = {offset}"
        for topic, partition, offset in positions
    )
    samples = log.filter(predicate or "false").select(
        *PARTITION_KEYS, "msg_offset", "msg_key", "msg_value"
    )
    return with_mandatory_fields(
        with_expected_rows(samples.distinct(), "topic", SAMPLED_TOPICS)
    )


def sample_topic_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the first message of the node, edge and metadata topics, and save them as JSON."""
    samples = get_first_messages(read_table(spark, data_dir, "topic_log"))
    return write_snapshot(
        samples, resolve_output_folder(spark, output_dir) / "topic_samples", "json"
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges between consecutive messages in each partition.

    Consumers that tolerate data loss skip these gaps silently.
    """
    log = read_table(spark, data_dir, "topic_log")
    gaps, gap_count = checkpoint_with_count(
        with_neighbours(
            partial_message_counts(log), PARTITION_KEYS, ["word"], ["last_offset"]
        )
        .filter(
            "messages < last_offset - coalesce(previous.last_offset, first_offset - 1)"
        )
        .withColumn("after", covered_offsets())
        .withColumn("before", F.expr("array_prepend(after, previous.last_offset)"))
        .selectExpr(*PARTITION_KEYS, "inline(arrays_zip(before, after))")
        .filter("after - before > 1")
    )

    boundaries = gaps.selectExpr(
        *PARTITION_KEYS, "explode(array(before, after)) AS msg_offset"
    )
    timestamps = (
        log.join(
            broadcast_if_small(boundaries, 2 * gap_count),
            boundaries.columns,
            "left_semi",
        )
        .select(*boundaries.columns, "logged_at")
        .distinct()
    )
    for side in ("before", "after"):
        gaps = gaps.join(
            timestamps.toDF(*PARTITION_KEYS, side, f"logged_{side}"),
            [*PARTITION_KEYS, side],
        )
    return gaps.selectExpr(
        *PARTITION_KEYS,
        "before + 1 AS gap_start",
        "after - 1 AS gap_end",
        "after - before - 1 AS missing",
        "logged_before",
        "logged_after",
    )


def compact_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted log containing only the latest event for each node, edge or file.

    ``subject`` is read from the payload because message keys can be wrong. ``superseded`` counts
    the earlier events dropped for that subject.
    """
    subject = f"if(topic IN ('{NODES}', '{EDGES}'), id, file_path) AS subject"
    log = read_payloads(spark, data_dir)
    events = select_events(log, TOPICS, "id", "file_path").selectExpr(
        *LOG_COLUMNS, subject
    )
    superseded = F.expr("count(DISTINCT partition_id, msg_offset) - 1 AS superseded")
    latest_events = latest_per_key(events, ["subject", "topic"], LOG_ORDER, superseded)
    snapshot = write_snapshot(
        latest_events.select(*LOG_COLUMNS, "subject", "superseded"),
        resolve_output_folder(spark, output_dir) / "compacted_log",
    )
    return snapshot.select(
        "topic",
        "subject",
        "partition_id",
        "msg_offset",
        "msg_key",
        "msg_value",
        "superseded",
    )

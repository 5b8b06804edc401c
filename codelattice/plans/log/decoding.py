"""Decode each topic's messages into typed columns and quarantine invalid messages.

Every job returns one row per message. Invalid messages have their rejection reason in ``problem``
and are also written, with their raw value, to the topic's quarantine table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import EDGES, ERRORS, METADATA, NODES, PAYLOAD_FIELDS
from codelattice.operators.messages import decode, drop_valid_payloads
from codelattice.session import checkpoint
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.snapshots import write_snapshot
from codelattice.sources.tables import read_table

_POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")


def _decode_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None, topic: str
) -> DataFrame:
    fields = list(PAYLOAD_FIELDS[topic])
    log = read_table(spark, data_dir, "topic_log").filter(F.col("topic") == topic)
    messages = log.select(*_POSITION_COLUMNS, "msg_value").distinct()
    decoded = checkpoint(drop_valid_payloads(decode(messages, fields, [topic])))
    write_snapshot(
        decoded.filter("problem IS NOT NULL").select(
            *_POSITION_COLUMNS, "msg_value", "problem"
        ),
        resolve_output_folder(spark, output_dir) / "quarantine" / topic,
    )
    return decoded.select("partition_id", "msg_offset", "problem", *fields)


def parse_node_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the node topic. Valid messages require an id."""
    return _decode_topic(spark, data_dir, output_dir, NODES)


def parse_edge_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the edge topic. Valid messages require an id and both endpoints."""
    return _decode_topic(spark, data_dir, output_dir, EDGES)


def parse_metadata_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the metadata topic. Valid messages require a file path."""
    return _decode_topic(spark, data_dir, output_dir, METADATA)


def parse_error_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the error topic. Valid messages require a file path."""
    return _decode_topic(spark, data_dir, output_dir, ERRORS)

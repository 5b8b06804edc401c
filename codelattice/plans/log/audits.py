"""Audit producer compliance with the message contract and id scheme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.ids import edge_id_key, error_id_key, node_id_key, uuid5
from codelattice.model import EDGES, METADATA, NODES, SCHEMA_VERSION, TOPICS
from codelattice.operators.keyed import with_expected_rows
from codelattice.operators.messages import decode, select_events
from codelattice.operators.offsets import partial_message_counts
from codelattice.sources.tables import read_payloads

_FORMAT_CHECKS = {
    "events": "problem IS NULL",
    "rejected": "problem IS NOT NULL",
    "missing_version": "problem IS NULL AND schema_version IS NULL",
    "other_version": f"schema_version != '{SCHEMA_VERSION}'",
    "missing_time": "problem IS NULL AND event_time IS NULL",
    "key_mismatch": "problem IS NULL AND (msg_key = id) IS NOT TRUE",
}


def message_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages and events with an invalid version, timestamp or key per topic."""
    log = read_payloads(spark, data_dir).filter(F.col("topic").isin(*TOPICS))
    decoded = decode(log, ["id", "schema_version", "event_time"])
    check_columns = (
        F.expr(condition).alias(name) for name, condition in _FORMAT_CHECKS.items()
    )
    counts = (
        partial_message_counts(decoded, *check_columns)
        .groupBy("topic")
        .agg(
            F.sum("messages").alias("messages"),
            *(
                F.expr(f"sum(messages) FILTER (WHERE {name}) AS {name}")
                for name in _FORMAT_CHECKS
            ),
        )
    )
    return with_expected_rows(counts, "topic", TOPICS).fillna(0)


def audit_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute event ids from their payloads and count mismatches per topic and schema version.

    A producer using a different id scheme creates duplicates in the stores on every replay.
    """
    topic = F.col("topic")
    id_key = (
        F.when(topic == NODES, node_id_key("file_path", "ast_path"))
        .when(
            topic == EDGES, edge_id_key("origin_file", "source_id", "target_id", "type")
        )
        .when(topic == METADATA, F.col("file_path"))
        .otherwise(error_id_key("file_path"))
    )
    fields = (
        "id",
        "schema_version",
        "file_path",
        "ast_path",
        "source_id",
        "target_id",
        "type",
    )
    checked_events = (
        select_events(read_payloads(spark, data_dir), TOPICS, *fields)
        .withColumn("is_wrong", F.col("id") != uuid5(id_key))
        .withColumn("wrong_file", F.expr("if(is_wrong, origin_file, NULL)"))
    )
    return (
        partial_message_counts(
            checked_events, "schema_version", "is_wrong", "wrong_file"
        )
        .groupBy("topic", "schema_version")
        .agg(
            F.expr("sum(messages) AS events"),
            F.expr("sum(if(is_wrong IS NULL, 0, messages)) AS checked"),
            F.expr("sum(if(is_wrong, messages, 0)) AS wrong"),
            F.expr("count(DISTINCT wrong_file) AS wrong_files"),
        )
    )

"""In-place data quality checks for a log and its downstream stores."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import TOPICS
from codelattice.operators.keyed import prepare_skew_join, with_expected_rows
from codelattice.operators.offsets import partial_message_counts
from codelattice.operators.validation import with_missing_side
from codelattice.plans.log.topics import with_mandatory_fields
from codelattice.session import checkpoint, ensure_min_parallelism
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.message_log import LogDump, LogSource
from codelattice.streaming.sinks import (
    stream_edge_sink,
    stream_metadata_sink,
    stream_node_sink,
)

logger = logging.getLogger(__name__)


class StoredRows(NamedTuple):
    """The rows visible to readers of the node, edge and metadata stores."""

    nodes: DataFrame
    edges: DataFrame
    metadata: DataFrame


def _summarize_topics(log: LogSource) -> DataFrame:
    """Return the offset range and total and incomplete message counts for each required topic."""
    messages = ensure_min_parallelism(log.read(), "msg_offset").filter(
        F.col("topic").isin(*TOPICS)
    )
    is_complete = F.expr("has_schema_version AND has_event_time AS is_complete")
    partial_counts = partial_message_counts(
        with_mandatory_fields(messages), is_complete
    )
    stats = partial_counts.groupBy("topic").agg(
        F.expr("min(first_offset) AS begin_offset"),
        F.expr("max(last_offset) + 1 AS end_offset"),
        F.expr("sum(messages) AS messages"),
        F.expr("sum(messages) FILTER (WHERE NOT is_complete) AS incomplete"),
    )
    is_listed = F.col("topic").isin(log.listed_topics())
    return (
        with_expected_rows(stats, "topic", TOPICS)
        .fillna(0)
        .withColumn("listed", is_listed)
    )


def verify(log: LogSource, stored: StoredRows) -> DataFrame:
    """Check topic existence, mandatory fields, key uniqueness and edge referential integrity.

    Returns twelve rows with ``check_name``, ``subject``, the ``examined`` and ``offenders``
    counts, and ``passed``. Logs offset ranges and store row counts. The inputs are not copied.
    """
    topics = checkpoint(_summarize_topics(log))
    checks = [
        topics.selectExpr("'topic_listed'", "topic", "1L", "if(listed, 0L, 1L)"),
        topics.selectExpr("'mandatory_fields'", "topic", "messages", "incomplete"),
    ]
    for (name, df), key in zip(stored._asdict().items(), ("id", "id", "file_path")):
        count_exprs = "coalesce(sum(count), 0)", "count_if(count > 1)"
        checks.append(
            df.groupBy(key)
            .count()
            .selectExpr("'unique_keys'", repr(name), *count_exprs)
        )
    edges = with_missing_side(
        stored.edges, prepare_skew_join(stored.nodes.select("id").distinct())
    )
    checks.append(
        edges.selectExpr("'endpoints'", "'edges'", "count(*)", "count(missing_side)")
    )
    results = checkpoint(
        reduce(DataFrame.union, checks)
        .toDF("check_name", "subject", "examined", "offenders")
        .withColumn("passed", F.col("offenders") == 0)
    )
    for topic in topics.select(
        "topic", "begin_offset", "end_offset", "messages"
    ).collect():
        logger.info("%s: offsets from %d to before %d, %d messages", *topic)
    for store in results.filter("check_name = 'unique_keys'").collect():
        logger.info("%s: %d rows stored", store.subject, store.examined)
    return results


def verify_live_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the node, edge and metadata sinks to the end of the log, then ``verify`` in place."""
    output = resolve_output_folder(spark, output_dir).path
    sinks = (stream_node_sink, stream_edge_sink, stream_metadata_sink)
    stored = StoredRows(*(sink(spark, data_dir, output) for sink in sinks))
    return verify(LogDump(spark, data_dir), stored)

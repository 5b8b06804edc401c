"""Batch jobs that rewrite or republish the stored graph.

Inputs are not modified. New tables are written to ``graph_nodes`` and ``graph_edges`` in the
output folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import EDGES, LOG_ORDER, METADATA, NODES
from codelattice.operators.keyed import latest_per_key, lookup_join, with_endpoint
from codelattice.operators.messages import encode, select_events, node_properties
from codelattice.plans.log.emissions import EMISSION_KEY, select_emission_events
from codelattice.session import checkpoint
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.message_log import get_output_log
from codelattice.sources.snapshots import write_snapshot
from codelattice.sources.tables import (
    EDGE_COLUMNS,
    NODE_COLUMNS,
    read_payloads,
    read_table,
)

_RECENCY_ORDER = ("event_time", *LOG_ORDER)


def merge_nodes_by_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log's nodes by event time so that an old replay cannot overwrite newer data.

    Writes the full merged table and returns the merge action for each id in the log.
    """
    log = read_payloads(spark, data_dir)
    events = (
        select_events(log, [NODES], *NODE_COLUMNS)
        .select(*NODE_COLUMNS, *LOG_ORDER)
        .distinct()
    )
    latest_events = latest_per_key(
        events, ["id"], _RECENCY_ORDER, F.count("*").alias("events")
    )
    stored_nodes = read_table(spark, data_dir, "graph_nodes").dropDuplicates(["id"])

    node_struct = F.struct(*NODE_COLUMNS)
    action = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN struct(new.event_time) > struct(old.event_time) THEN 'updated'
             ELSE 'skipped' END
    """
    merged = checkpoint(
        stored_nodes.select("id", node_struct.alias("old"))
        .join(
            latest_events.select("id", "events", node_struct.alias("new")), "id", "full"
        )
        .withColumn("action", F.expr(action))
        .withColumn("node", F.expr("if(action = 'skipped', old, new)"))
        .select("node.*", "action", "events")
    )
    write_snapshot(
        merged.select(NODE_COLUMNS),
        resolve_output_folder(spark, output_dir) / "graph_nodes",
    )
    return merged.filter("events IS NOT NULL").select(
        "id", "action", "events", "type", "file_path", "code", "event_time"
    )


def prune_stale_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the graph without stale rows from earlier file versions, and return per-file counts.

    A node is stale if its file has a newer node. An edge is stale if it has a stale endpoint or
    predates the latest node in its source node's file. Rows with a null time or file are kept.
    """
    output = resolve_output_folder(spark, output_dir)
    stored_nodes = read_table(spark, data_dir, "graph_nodes")
    latest_times = stored_nodes.groupBy("file_path").agg(
        F.max("event_time").alias("latest_time")
    )
    nodes = checkpoint(
        lookup_join(
            stored_nodes.distinct(), latest_times, "file_path", "left"
        ).withColumn("stale", F.expr("(event_time < latest_time) IS TRUE"))
    )

    edges = read_table(spark, data_dir, "graph_edges").distinct()
    source_nodes = nodes.select("id", "file_path", "latest_time", "stale")
    edges = with_endpoint(edges, source_nodes, "source", "left")
    edges = with_endpoint(
        edges, nodes.filter("stale").select("id", "stale"), "target", "left"
    )
    is_stale = "(source_stale OR target_stale OR event_time < source_latest_time) IS TRUE AS stale"
    edges = checkpoint(
        edges.selectExpr(*EDGE_COLUMNS, "source_file_path AS file_path", is_stale)
    )

    write_snapshot(
        nodes.filter("NOT stale").select(NODE_COLUMNS), output / "graph_nodes"
    )
    write_snapshot(
        edges.filter("NOT stale").select(EDGE_COLUMNS), output / "graph_edges"
    )
    return (
        nodes.selectExpr("file_path", "stale", "true AS is_node", "latest_time")
        .union(edges.selectExpr("file_path", "stale", "false", "NULL"))
        .filter("file_path IS NOT NULL")
        .groupBy("file_path")
        .agg(
            F.expr("max(latest_time) AS latest_time"),
            F.expr("count_if(is_node AND NOT stale) AS kept_nodes"),
            F.expr("count_if(is_node AND stale) AS stale_nodes"),
            F.expr("count_if(NOT is_node AND NOT stale) AS kept_edges"),
            F.expr("count_if(NOT is_node AND stale) AS stale_edges"),
        )
    )


def _find_superseding_emissions(
    log: DataFrame, node_events: DataFrame, stored_nodes: DataFrame
) -> DataFrame:
    """Return each file's latest emission with a metadata event, if newer than its stored nodes."""
    completed_emissions = select_events(
        log, [METADATA], "file_path", "event_time"
    ).selectExpr("file_path AS origin_file", "event_time")
    stored_times = stored_nodes.groupBy(F.col("file_path").alias("origin_file")).agg(
        F.max("event_time").alias("stored_time")
    )
    return (
        node_events.select(EMISSION_KEY)
        .distinct()
        .join(completed_emissions.distinct(), EMISSION_KEY)
        .groupBy("origin_file")
        .agg(F.max("event_time").alias("event_time"))
        .join(stored_times, "origin_file", "left")
        .filter("stored_time IS NULL OR stored_time < event_time")
        .select(EMISSION_KEY)
    )


def replace_file_graphs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored graph of each reparsed file with its latest completed run.

    Unlike an upsert, this deletes nodes that no longer exist, along with their incident edges.
    Writes both tables and returns the change type for each node of the replaced files.
    """
    output = resolve_output_folder(spark, output_dir)
    log = read_payloads(spark, data_dir)
    stored_nodes = read_table(spark, data_dir, "graph_nodes")
    node_events = checkpoint(
        select_emission_events(log, [NODES], *NODE_COLUMNS).select(
            "origin_file", *NODE_COLUMNS, *LOG_ORDER
        )
    )
    new_emissions = checkpoint(
        _find_superseding_emissions(log, node_events, stored_nodes)
    )
    new_nodes = node_events.join(new_emissions, EMISSION_KEY, "left_semi")

    replaced_files = new_emissions.toDF("file_path", "replaced_at")
    changes = checkpoint(
        stored_nodes.join(replaced_files, "file_path")
        .selectExpr("file_path", "id", "replaced_at", "false AS is_new")
        .union(new_nodes.selectExpr("origin_file", "id", "event_time", "true"))
        .groupBy("file_path", "id", "replaced_at")
        .agg(
            F.expr(
                "if(every(is_new), 'added', if(any(is_new), 'kept', 'deleted')) AS change"
            )
        )
    )
    affected_ids = checkpoint(
        changes.groupBy("id").agg(F.expr("every(change = 'deleted') AS deleted"))
    )
    deleted_ids = affected_ids.filter("deleted").select("id")

    def upsert(
        existing: DataFrame, updates: DataFrame, columns: list[str]
    ) -> DataFrame:
        combined = existing.selectExpr(*columns, "false AS is_new").unionByName(
            updates.selectExpr(*columns, "true AS is_new", *LOG_ORDER),
            allowMissingColumns=True,
        )
        return latest_per_key(combined, ["id"], ["is_new", *_RECENCY_ORDER])

    nodes = upsert(stored_nodes, new_nodes, NODE_COLUMNS).join(
        deleted_ids, "id", "left_anti"
    )
    write_snapshot(nodes.select(NODE_COLUMNS), output / "graph_nodes")

    other_edges = read_table(spark, data_dir, "graph_edges").join(
        affected_ids.selectExpr("id AS source_id"), "source_id", "left_anti"
    )
    new_edges = select_emission_events(log, [EDGES], *EDGE_COLUMNS).join(
        new_emissions, EMISSION_KEY, "left_semi"
    )
    edges = upsert(other_edges, new_edges, EDGE_COLUMNS)
    for endpoint_col in ("source_id", "target_id"):
        edges = edges.join(deleted_ids.toDF(endpoint_col), endpoint_col, "left_anti")
    write_snapshot(edges.select(EDGE_COLUMNS), output / "graph_edges")
    return changes.select("file_path", "id", "change", "replaced_at")


def republish_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the stored graph to backfill a consumer after topic retention has expired.

    Returns the messages as read back from the log. The store does not record which file an edge
    came from, so edge messages have no ``origin_file``.
    """
    properties = node_properties(F.col("name").isNotNull(), F.lit(None).cast("string"))
    nodes = read_table(spark, data_dir, "graph_nodes").distinct()
    edges = read_table(spark, data_dir, "graph_edges").distinct()
    messages = encode(
        nodes.withColumn("properties", properties), NODES, F.col("file_path")
    ).union(encode(edges, EDGES, F.lit(None)))
    log = get_output_log(resolve_output_folder(spark, output_dir))
    log.append(checkpoint(messages))
    time_text = F.get_json_object("msg_value", "$.event_time").alias("time_text")
    return log.read_last_segment().select("topic", "msg_key", "msg_value", time_text)

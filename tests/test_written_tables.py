"""Tests for the output tables written by the log and store jobs."""

import json
import logging

from codelattice.model import EDGES, ERRORS, NODES
from codelattice.plans.log import decoding, topics
from codelattice.plans.store import maintenance
from codelattice.sources.tables import LOG_COLUMNS
from codelattice.sql import equivalent_sql, expand_sql
from tests.support.tables import (
    assert_same_rows,
    iso,
    parametrize_jobs,
    select_columns,
    query_duckdb,
    read_rows,
    write_tables,
    read_output_rows,
)


def index_by_id(rows):
    return {row["id"]: row for row in rows}


def read_graph_tables(result):
    return [
        index_by_id(read_rows(result.data_dir, name))
        for name in ("graph_nodes", "graph_edges")
    ]


def rerun_job_on_output(job, result, data_dir, **table_overrides):
    """Run the job's equivalent SQL with its own output as input and return the rows."""
    tables = {
        name: read_rows(result.data_dir, name) for name in ("topic_log", "graph_edges")
    }
    return query_duckdb(
        write_tables(data_dir, **tables | table_overrides), equivalent_sql(job)
    )


@parametrize_jobs(
    decoding.parse_node_messages,
    decoding.parse_edge_messages,
    decoding.parse_metadata_messages,
)
def test_rejected_messages_are_quarantined_with_their_raw_value(result):
    (topic_dir,) = (result.output / "quarantine").iterdir()
    messages = [
        row
        for row in read_rows(result.data_dir, "topic_log")
        if row["topic"] == topic_dir.name
    ]
    raw_values = {
        (row["partition_id"], row["msg_offset"]): row["msg_value"] for row in messages
    }
    expected = [
        row
        | {
            "topic": topic_dir.name,
            "msg_value": raw_values[row["partition_id"], row["msg_offset"]],
        }
        for row in select_columns(result.rows, "partition_id", "msg_offset", "problem")
        if row["problem"]
    ]
    assert_same_rows(read_output_rows(topic_dir), expected)


@parametrize_jobs(topics.compact_log)
def test_log_compaction_is_idempotent(job, result, tmp_path):
    compacted = select_columns(
        read_output_rows(result.output / "compacted_log"), *LOG_COLUMNS
    )
    original = {tuple(row.values()) for row in read_rows(result.data_dir, "topic_log")}
    assert all(tuple(row.values()) in original for row in compacted)
    rerun_rows = rerun_job_on_output(job, result, tmp_path, topic_log=compacted)
    assert_same_rows(rerun_rows, [row | {"superseded": 0} for row in result.rows])


def test_missing_topic_logs_error(spark, locate, caplog):
    with caplog.at_level(logging.ERROR, "codelattice"):
        topics.verify_topic_offsets(spark, locate("awkward"))
    assert f"the broker does not list the required topic {ERRORS}" in caplog.messages


@parametrize_jobs(maintenance.merge_nodes_by_time)
def test_node_merge_writes_full_table_and_is_idempotent(job, result, tmp_path):
    merged_nodes = read_output_rows(result.output / "graph_nodes")
    stored_nodes, _ = read_graph_tables(result)
    upserted_nodes = index_by_id(
        row for row in result.rows if row["action"] != "skipped"
    )
    assert sorted(row["id"] for row in merged_nodes) == sorted(
        stored_nodes | upserted_nodes
    )
    columns = ("type", "file_path", "code", "event_time")
    for row in merged_nodes:
        if row["id"] in upserted_nodes:
            assert select_columns([row], *columns) == select_columns(
                [upserted_nodes[row["id"]]], *columns
            )
        else:
            assert row == stored_nodes[row["id"]]
    rerun_rows = rerun_job_on_output(job, result, tmp_path, graph_nodes=merged_nodes)
    assert all(row["action"] == "skipped" for row in rerun_rows)


@parametrize_jobs(maintenance.prune_stale_graph)
def test_pruning_removes_stale_rows_and_is_idempotent(job, result, tmp_path):
    pruned_tables = {
        name: read_output_rows(result.output / name)
        for name in ("graph_nodes", "graph_edges")
    }
    nodes, edges = read_graph_tables(result)
    latest_time_by_file = {row["file_path"]: row["latest_time"] for row in result.rows}

    def is_stale(row, node_id):
        latest_time = (
            latest_time_by_file.get(nodes[node_id]["file_path"])
            if node_id in nodes
            else None
        )
        return bool(
            latest_time and row["event_time"] and row["event_time"] < latest_time
        )

    stale_node_ids = {
        node_id for node_id, node in nodes.items() if is_stale(node, node_id)
    }
    current_edges = [
        edge for edge in edges.values() if not is_stale(edge, edge["source_id"])
    ]
    expected_edges = [
        edge
        for edge in current_edges
        if not stale_node_ids & {edge["source_id"], edge["target_id"]}
    ]
    assert_same_rows(
        pruned_tables["graph_nodes"],
        [nodes[node_id] for node_id in set(nodes) - stale_node_ids],
    )
    assert_same_rows(pruned_tables["graph_edges"], expected_edges)
    expected_report = [
        row | {"stale_nodes": 0, "stale_edges": 0} for row in result.rows
    ]
    assert_same_rows(
        rerun_job_on_output(job, result, tmp_path, **pruned_tables), expected_report
    )


@parametrize_jobs(maintenance.replace_file_graphs)
def test_replaces_file_graphs_and_preserves_other_files(result):
    nodes, edges = (
        read_output_rows(result.output / name)
        for name in ("graph_nodes", "graph_edges")
    )
    old_nodes, old_edges = read_graph_tables(result)
    affected_ids = set(index_by_id(result.rows))
    deleted_ids = affected_ids - {
        row["id"] for row in result.rows if row["change"] != "deleted"
    }
    assert sorted(row["id"] for row in nodes) == sorted(
        (set(old_nodes) | affected_ids) - deleted_ids
    )
    assert all(
        row == old_nodes[row["id"]] for row in nodes if row["id"] not in affected_ids
    )

    replacement_keys = {(row["file_path"], row["replaced_at"]) for row in result.rows}
    edges_sql = "FROM ({{plans/log/emitted_events.sql}}) WHERE is_edge"
    order_by_clause = "ORDER BY event_time, msg_offset, partition_id"
    edge_events = query_duckdb(
        result.data_dir, expand_sql(f"{edges_sql} {order_by_clause}")
    )
    merged_edges = index_by_id(
        edge for edge in old_edges.values() if edge["source_id"] not in affected_ids
    )
    merged_edges |= index_by_id(
        e
        for e in edge_events
        if (e["origin_file"], e["event_time"]) in replacement_keys
    )
    expected_edges = [
        e
        for e in merged_edges.values()
        if not deleted_ids & {e["source_id"], e["target_id"]}
    ]
    columns = (
        "id",
        "source_id",
        "target_id",
        "type",
        "callee",
        "schema_version",
        "event_time",
    )
    assert_same_rows(edges, select_columns(expected_edges, *columns))


@parametrize_jobs(maintenance.republish_graph)
def test_republished_messages_decode_to_the_stored_rows(result):
    records_by_topic = dict(zip((NODES, EDGES), read_graph_tables(result)))
    assert len(result.rows) == sum(map(len, records_by_topic.values()))
    for row in result.rows:
        record = records_by_topic[row["topic"]].pop(row["msg_key"])
        record["event_time"] = record["event_time"] and iso(record["event_time"])
        property_key = "name" if row["topic"] == NODES else "callee"
        if (value := record.pop(property_key)) is not None:
            record["properties"] = {property_key: value}
        elif row["topic"] == NODES:
            record["properties"] = {}
        assert json.loads(row["msg_value"]) == record
        assert row["time_text"] == record["event_time"]

    offsets = select_columns(
        read_output_rows(result.output / "log"), "topic", "partition_id", "msg_offset"
    )
    assert len({tuple(offset.values()) for offset in offsets}) == len(result.rows)

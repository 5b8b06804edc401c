"""Detect edges with late-arriving or missing endpoint nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import EDGES, LOG_ORDER, NODES
from codelattice.operators.keyed import latest_per_key, prepare_skew_join
from codelattice.operators.messages import select_events
from codelattice.operators.validation import with_missing_side
from codelattice.sources.tables import read_payloads, read_table


def _read_known_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored or delivered node ``id`` with ``known_at`` (null for stored nodes)."""
    stored = read_table(spark, data_dir, "graph_nodes").selectExpr(
        "id", "timestamp(NULL)"
    )
    delivered = select_events(read_payloads(spark, data_dir), [NODES], "id")
    known_at = F.expr(
        "if(bool_or(logged_at IS NULL), NULL, min(logged_at)) AS known_at"
    )
    return prepare_skew_join(
        delivered.select("id", "logged_at").union(stored).groupBy("id").agg(known_at)
    )


def _read_edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ("id", "source_id", "target_id", "type")
    events = select_events(read_payloads(spark, data_dir), [EDGES], *fields)
    return events.select(*fields, "origin_file", "logged_at", *LOG_ORDER)


def pending_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List edges whose latest event references a node that is neither stored nor delivered."""
    waiting_since = F.min("logged_at").alias("waiting_since")
    latest = latest_per_key(
        _read_edge_events(spark, data_dir), ["id"], LOG_ORDER, waiting_since
    )
    return (
        with_missing_side(latest, _read_known_nodes(spark, data_dir).select("id"))
        .filter("missing_side IS NOT NULL")
        .select(
            "id",
            "source_id",
            "target_id",
            "type",
            "origin_file",
            "missing_side",
            "waiting_since",
        )
    )


def edges_before_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new edges that were missing an endpoint node on every delivery attempt.

    A sink without retries would drop these edges. ``ready_at`` is when both endpoints of the
    latest attempt became available, or null if either never arrived.
    """
    stored_ids = read_table(spark, data_dir, "graph_edges").select("id")
    new_edges = _read_edge_events(spark, data_dir).join(stored_ids, "id", "left_anti")
    ready_at_sql = (
        "if(missing_side IS NULL, greatest(source_known_at, target_known_at), NULL)"
    )
    attempts = with_missing_side(
        new_edges, _read_known_nodes(spark, data_dir)
    ).selectExpr(
        "id",
        "type",
        "origin_file",
        "logged_at",
        *LOG_ORDER,
        f"{ready_at_sql} AS ready_at",
        f"missing_side IS NOT NULL OR ({ready_at_sql} > logged_at) IS TRUE AS is_early",
    )
    aggregates = (
        F.count("*").alias("attempts"),
        F.bool_and("is_early").alias("is_lost"),
    )
    return (
        latest_per_key(attempts.distinct(), ["id"], LOG_ORDER, *aggregates)
        .filter("is_lost")
        .select("id", "type", "origin_file", "attempts", "logged_at", "ready_at")
    )

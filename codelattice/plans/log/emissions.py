"""Validate and compare the graphs delivered through the log.

An emission is one parser run over one file: the node and edge events that share an
``origin_file`` and an ``event_time``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import EDGES, LOG_ORDER, NODES
from codelattice.operators.keyed import lookup_join
from codelattice.operators.messages import select_events
from codelattice.operators.sequences import with_neighbours
from codelattice.session import checkpoint
from codelattice.sources.tables import read_payloads

EMISSION_KEY = ["origin_file", "event_time"]


def select_emission_events(
    log: DataFrame, topics: list[str], *fields: str
) -> DataFrame:
    """Select events in ``topics`` with a non-null emission key, decoding ``id`` and ``fields``."""
    events = select_events(
        log.filter("origin_file IS NOT NULL"), topics, "id", "event_time", *fields
    )
    return events.filter("event_time IS NOT NULL")


def validate_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each emission independently for duplicate ids and dangling edges."""
    log = read_payloads(spark, data_dir)
    occurrences = F.count_distinct(*LOG_ORDER).alias("copies")
    nodes = checkpoint(
        select_emission_events(log, [NODES])
        .groupBy(*EMISSION_KEY, "id")
        .agg(occurrences)
    )

    endpoints = ("source_id", "target_id")
    edges = select_emission_events(log, [EDGES], *endpoints).select(
        *EMISSION_KEY, *LOG_ORDER, "id", *endpoints
    )
    for endpoint in endpoints:
        node_ids = nodes.selectExpr(
            *EMISSION_KEY, f"id AS {endpoint}", f"true AS has_{endpoint}"
        )
        edges = edges.join(node_ids, [*EMISSION_KEY, endpoint], "left")
    edges = (
        edges.selectExpr(
            *EMISSION_KEY,
            *LOG_ORDER,
            "id",
            "(has_source_id AND has_target_id) IS NULL AS dangles",
        )
        .distinct()
        .groupBy(*EMISSION_KEY, "id")
        .agg(
            F.count("*").alias("copies"), F.count_if("dangles").alias("dangling_edges")
        )
    )

    count_columns = [
        "nodes",
        "edges",
        "duplicate_nodes",
        "duplicate_edges",
        "dangling_edges",
    ]
    counts_per_id = nodes.selectExpr(
        "*", "copies AS nodes", "copies - 1 AS duplicate_nodes"
    ).unionByName(
        edges.selectExpr("*", "copies AS edges", "copies - 1 AS duplicate_edges"),
        allowMissingColumns=True,
    )
    return (
        counts_per_id.groupBy(EMISSION_KEY)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .withColumn(
            "valid", F.expr("duplicate_nodes + duplicate_edges + dangling_edges = 0")
        )
    )


def emission_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count node and edge ids retained, added and removed since each file's previous emission."""
    log = read_payloads(spark, data_dir)
    emitted_ids = checkpoint(
        select_emission_events(log, [NODES, EDGES])
        .select(*EMISSION_KEY, "topic", "id")
        .distinct()
    )

    def count_per_emission(df: DataFrame, prefix: str = "") -> DataFrame:
        return df.groupBy(EMISSION_KEY).agg(
            F.expr(f"count_if(topic = '{NODES}') AS {prefix}nodes"),
            F.expr(f"count_if(topic = '{EDGES}') AS {prefix}edges"),
        )

    history = with_neighbours(
        count_per_emission(emitted_ids),
        ["origin_file"],
        ["event_time"],
        ["nodes", "edges"],
    )
    pairs = checkpoint(
        history.filter("previous IS NOT NULL").selectExpr(
            *EMISSION_KEY,
            "nodes",
            "edges",
            "previous",
            "previous.event_time AS previous_time",
        )
    )
    previous_ids = emitted_ids.withColumnRenamed("event_time", "previous_time")
    retained_ids = lookup_join(
        emitted_ids, pairs.select(*EMISSION_KEY, "previous_time"), EMISSION_KEY
    ).join(previous_ids, previous_ids.columns, "left_semi")
    return (
        pairs.join(count_per_emission(retained_ids, "kept_"), EMISSION_KEY, "left")
        .fillna(0, ["kept_nodes", "kept_edges"])
        .selectExpr(
            *EMISSION_KEY,
            "previous_time",
            "kept_nodes",
            "nodes - kept_nodes AS added_nodes",
            "previous.nodes - kept_nodes AS removed_nodes",
            "kept_edges",
            "edges - kept_edges AS added_edges",
            "previous.edges - kept_edges AS removed_edges",
            "added_nodes + removed_nodes + added_edges + removed_edges = 0 AS stable",
        )
    )

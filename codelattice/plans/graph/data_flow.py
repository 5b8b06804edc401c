"""Data flow analysis over stored DFG edges: unused assignments and taint tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import ASSIGNMENT_TYPES
from codelattice.operators.keyed import (
    broadcast_if_small,
    prepare_skew_join,
    with_endpoint,
)
from codelattice.operators.traversal import find_nearest_origins, reverse_arcs
from codelattice.plans.graph.structure import LOCALITY_COLUMNS, build_stored_graph
from codelattice.session import checkpoint, checkpoint_with_count
from codelattice.sources.tables import read_nodes, read_table

# Taint sources read external input; taint sinks execute their arguments.
TAINT_SOURCE_CALLS = ("input", "getenv")
TAINT_SINK_CALLS = ("eval", "exec", "system")

# Node types whose value is tainted when one of their children is.
TAINT_PROPAGATOR_TYPES = (
    "Call",
    "keyword",
    "Attribute",
    "Subscript",
    "BinOp",
    "JoinedStr",
    "FormattedValue",
    "Tuple",
    "List",
    "Dict",
    *ASSIGNMENT_TYPES,
)


def unused_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find simple variable assignments with no outgoing DFG edge."""
    edges = read_table(spark, data_dir, "graph_edges")
    ast_edges = edges.filter("type = 'AST'").select("source_id", "target_id")

    def read_nodes_by_type(types: tuple[str, ...], *columns: str) -> DataFrame:
        nodes = read_nodes(spark, data_dir, "type", *columns)
        return nodes.filter(F.col("type").isin(*types)).drop("type")

    def get_source_ids(df: DataFrame) -> DataFrame:
        return df.selectExpr("source_id AS id").distinct()

    assigned_ids = get_source_ids(
        with_endpoint(ast_edges, read_nodes_by_type(("Store",)), "target")
    )
    targets = read_nodes_by_type(("Name",), "name").join(assigned_ids, "id")
    unused = read_nodes_by_type(
        ASSIGNMENT_TYPES, "file_path", "start_line", "code"
    ).join(get_source_ids(edges.filter("type = 'DFG'")), "id", "left_anti")
    child_edges = with_endpoint(
        ast_edges, prepare_skew_join(unused.select("id")), "source"
    )
    target_names = (
        with_endpoint(child_edges, targets, "target")
        .groupBy(F.col("source_id").alias("id"))
        .agg(
            F.array_join(F.array_sort(F.collect_set("target_name")), ",").alias("names")
        )
    )
    return unused.join(target_names, "id")


def tainted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace external input to calls that execute code or commands, for security review.

    Taint propagates from an assignment to reads of its variable, and from an expression to its
    parent. Returns each source-sink pair with its shortest path length.
    """
    nodes = read_nodes(spark, data_dir, "type", *LOCALITY_COLUMNS)
    edges = with_endpoint(
        read_table(spark, data_dir, "graph_edges").filter(
            "type IN ('AST', 'DFG', 'CALL')"
        ),
        nodes.select("id", "type"),
        "source",
    )
    taint_flags = (
        edges.filter(
            f"type = 'CALL' AND callee IN {TAINT_SOURCE_CALLS + TAINT_SINK_CALLS}"
        )
        .groupBy(F.col("target_id").alias("id"))
        .agg(
            F.expr(f"any(callee IN {TAINT_SOURCE_CALLS}) AS is_origin"),
            F.expr(f"any(callee IN {TAINT_SINK_CALLS}) AS is_sink"),
        )
    )
    propagates_taint = (
        f"type = 'DFG' OR type = 'AST' AND source_type IN {TAINT_PROPAGATOR_TYPES}"
    )
    taint_edges = edges.filter(propagates_taint).selectExpr(
        "if(type = 'DFG', source_id, target_id) AS source_id",
        "if(type = 'DFG', target_id, source_id) AS target_id",
    )
    graph = build_stored_graph(nodes.join(taint_flags, "id", "left"), taint_edges)

    sink_ids, num_sinks = checkpoint_with_count(
        graph.vertices.filter("is_sink").select("id")
    )
    sinks = (
        read_table(spark, data_dir, "graph_nodes")
        .join(broadcast_if_small(sink_ids, num_sinks), "id", "left_semi")
        .select("id", "file_path", "start_line", "code")
        .distinct()
    )
    # Each source is traced separately, so first prune edges that cannot reach a sink.
    sink_ancestors = find_nearest_origins(
        reverse_arcs(graph.arcs), graph.seeds("is_sink"), arc_length=0
    )
    arcs = graph.arcs.join(
        sink_ancestors.selectExpr("id AS target_id"), "target_id", "left_semi"
    )
    origins = graph.seeds("is_origin").join(sink_ancestors, "id", "left_semi")
    tainted = find_nearest_origins(checkpoint(arcs), origins, keep=None).filter(
        "hops > 0"
    )
    return tainted.join(sinks, "id").selectExpr(
        "origin AS origin_id",
        "id AS sink_id",
        "hops",
        "file_path",
        "start_line AS sink_line",
        "code AS sink_code",
    )

"""Structural graph analysis: AST depth, enclosing functions and fragments from message loss.

The store holds multiple versions of a file and may be missing edges, so these jobs do not assume
that AST edges form a tree.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import FUNCTION_TYPES
from codelattice.operators.components import connected_components
from codelattice.operators.traversal import Graph, build_graph, find_nearest_origins
from codelattice.sources.tables import read_edges, read_nodes, read_table

# Node columns that ``build_stored_graph`` requires for partitioning.
LOCALITY_COLUMNS = ("file_path", "event_time", "start_line")
_LINES_PER_SECTION = 1000


def build_stored_graph(nodes: DataFrame, arcs: DataFrame) -> Graph:
    """Build a graph of stored nodes, using file, parser run and line range as locality keys.

    Most edges connect nearby lines within the same file and parser run.
    """
    line_bucket = F.expr(f"start_line div {_LINES_PER_SECTION}")
    return build_graph(nodes, arcs, homes=["file_path", "event_time", line_bucket])


def build_syntax_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the stored AST edges and nodes, including node type, file and name."""
    nodes = read_nodes(spark, data_dir, "type", "name", *LOCALITY_COLUMNS)
    return build_stored_graph(
        nodes, read_table(spark, data_dir, "graph_edges").filter("type = 'AST'")
    )


def syntax_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's depth from the nearest Module node, or null if it is unreachable."""
    graph = build_syntax_graph(spark, data_dir)
    depths = find_nearest_origins(graph.arcs, graph.seeds("type = 'Module'"))
    return graph.vertices.join(depths, ["part", "id"], "left").selectExpr(
        "id", "file_path", "hops AS depth", "origin AS root_id"
    )


def nearest_functions(graph: Graph) -> DataFrame:
    """Map each node ``id`` inside a function to the nearest ``function_id`` and ``distance``."""
    functions = graph.vertices.filter(F.col("type").isin(*FUNCTION_TYPES))
    function_ids = functions.selectExpr("id AS source_id")
    # Start at each function's children and stop at nested functions, which are closer to their
    # own descendants.
    seeds = graph.arcs.join(function_ids, "source_id", "left_semi").selectExpr(
        "target_part AS part", "target_id AS id", "source_id AS origin", "1 AS hops"
    )
    traversable_arcs = graph.arcs.join(function_ids, "source_id", "left_anti")
    # In a cycle, a function can be its own nearest ancestor, so keep the two nearest origins.
    return (
        find_nearest_origins(traversable_arcs, seeds, keep=2)
        .filter("origin != id")
        .groupBy("part", "id")
        .agg(F.min(F.struct("hops", "origin")).alias("nearest"))
        .selectExpr("id", "nearest.origin AS function_id", "nearest.hops AS distance")
    )


def enclosing_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's innermost enclosing function, so that findings can be attributed to it."""
    graph = build_syntax_graph(spark, data_dir)
    function_names = graph.vertices.filter(
        F.col("type").isin(*FUNCTION_TYPES)
    ).selectExpr("id AS function_id", "name AS function_name")
    return (
        nearest_functions(graph)
        .join(function_names, "function_id")
        .select("id", "function_id", "function_name", "distance")
    )


def graph_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize connected components. Those without a root are disconnected from their file."""
    nodes = read_nodes(spark, data_dir, "type", *LOCALITY_COLUMNS)
    graph = build_stored_graph(nodes, read_edges(spark, data_dir))
    out_degrees = (
        graph.arcs.groupBy("source_part", "source_id")
        .count()
        .toDF("part", "id", "count")
    )
    return (
        graph.vertices.join(connected_components(graph), ["part", "id"])
        .join(out_degrees, ["part", "id"], "left")
        .groupBy(F.col("component").alias("piece_id"), "file_path")
        .agg(
            F.expr("count(*) AS nodes"),
            F.expr("sum(count) AS edges"),
            F.expr("count_if(type = 'Module') AS roots"),
        )
        .groupBy("piece_id")
        .agg(
            F.expr("sum(nodes) AS nodes"),
            F.expr("coalesce(sum(edges), 0) AS edges"),
            F.expr("count(file_path) AS files"),
            F.expr("min(file_path) AS first_file"),
            F.expr("sum(roots) > 0 AS has_root"),
        )
    )

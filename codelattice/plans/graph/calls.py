"""Call graph construction and analysis for stored functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codelattice.functions.paths import first_segment
from codelattice.model import FUNCTION_TYPES
from codelattice.operators.components import strong_components
from codelattice.operators.keyed import lookup_join, with_endpoint
from codelattice.operators.traversal import Graph, build_graph, find_nearest_origins
from codelattice.session import checkpoint
from codelattice.sources.tables import read_edges, read_nodes

ENTRY_NAMES = ("main", "run")


def _read_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = read_nodes(spark, data_dir, "type", "file_path", "name", "event_time")
    functions = nodes.filter(F.col("type").isin(*FUNCTION_TYPES)).drop("type")
    return checkpoint(functions.withColumn("package", first_segment("file_path")))


def _read_call_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_edges(spark, data_dir, "type", "callee").filter("type = 'CALL'")


def _resolve_call_sites(call_sites: DataFrame, functions: DataFrame) -> DataFrame:
    """Resolve each call site to a function in the caller's file or package.

    Definitions are aggregated to one row per name and scope first to avoid join fan-out.
    """
    calls = call_sites.selectExpr(
        "id AS edge_id", "source_id AS caller_id", "callee"
    ).join(functions.selectExpr("id AS caller_id", "file_path", "package"), "caller_id")
    latest_id_sql = (
        "min_by(id, struct(event_time IS NULL, -unix_micros(event_time), id))"
    )
    for scope, column in (("file", "file_path"), ("package", "package")):
        definitions = functions.groupBy(column, F.col("name").alias("callee")).agg(
            F.expr(f"count(*) AS {scope}_candidates"),
            F.expr(f"{latest_id_sql} AS {scope}_choice"),
        )
        calls = lookup_join(calls, definitions, [column, "callee"], "left")
    return calls.selectExpr(
        "edge_id",
        "caller_id",
        "callee",
        """CASE WHEN file_choice IS NOT NULL THEN 'file'
                WHEN package_choice IS NOT NULL THEN 'package'
                ELSE 'unresolved' END AS scope""",
        "coalesce(file_candidates, package_candidates, 0) AS candidates",
        "coalesce(file_choice, package_choice) AS function_id",
    )


def _build_call_graph(spark: SparkSession, data_dir: str) -> Graph:
    functions = _read_functions(spark, data_dir)
    arcs = (
        _resolve_call_sites(_read_call_sites(spark, data_dir), functions)
        .filter("function_id IS NOT NULL")
        .selectExpr("caller_id AS source_id", "function_id AS target_id")
        .distinct()
    )
    return build_graph(functions, arcs, homes=["package", "file_path"])


def resolve_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call by name within the caller's file, falling back to its package.

    If several definitions match, the latest is chosen, with ties broken by the smallest id.
    """
    return _resolve_call_sites(
        _read_call_sites(spark, data_dir), _read_functions(spark, data_dir)
    )


def callee_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call sites, callers, files and packages per callee, and rank by call site count."""
    calls_per_caller = (
        _read_call_sites(spark, data_dir)
        .filter("callee != ''")
        .groupBy("callee", "source_id")
        .count()
    )
    usage = checkpoint(
        with_endpoint(
            calls_per_caller, read_nodes(spark, data_dir, "file_path"), "source", "left"
        )
        .groupBy("callee")
        .agg(
            F.sum("count").alias("call_sites"),
            F.count("*").alias("callers"),
            F.count_distinct("source_file_path").alias("files"),
            F.count_distinct(first_segment("source_file_path")).alias("packages"),
        )
    )
    # This window runs in one task, but only sorts distinct counts: under sqrt(2n) for n calls.
    rank_window = Window.orderBy(F.desc("call_sites")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1
    ranks = (
        usage.groupBy("call_sites")
        .count()
        .select("call_sites", rank.alias("usage_rank"))
    )
    return lookup_join(usage, ranks, "call_sites").select(*usage.columns, "usage_rank")


def function_fan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's fan-in and fan-out, excluding self-calls."""
    functions = _read_functions(spark, data_dir)
    count_columns = ["call_sites", "unresolved", "fan_out", "fan_in"]
    unpivot_endpoints_sql = f"""
        stack(2, caller_id, count, if(function_id IS NULL, count, 0L), is_other, 0,
                 function_id, 0L, 0L, 0, is_other) AS (id, {", ".join(count_columns)})
    """
    call_metrics = (
        _resolve_call_sites(_read_call_sites(spark, data_dir), functions)
        .groupBy("caller_id", "function_id")
        .count()
        .withColumn("is_other", F.expr("if(caller_id != function_id, 1, 0)"))
        .selectExpr(unpivot_endpoints_sql)
        .groupBy("id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return (
        functions.join(call_metrics, "id", "left")
        .fillna(0, count_columns)
        .selectExpr("id", "file_path", "name", *count_columns, "fan_in = 0 AS uncalled")
    )


def call_reachability(
    spark: SparkSession, data_dir: str, entry_names: Sequence[str] = ENTRY_NAMES
) -> DataFrame:
    """Find each function's nearest entry point. Unreachable functions may be dead code."""
    graph = _build_call_graph(spark, data_dir)
    reachable = find_nearest_origins(
        graph.arcs, graph.seeds(F.col("name").isin(*entry_names))
    )
    return graph.vertices.join(reachable, "id", "left").selectExpr(
        "id",
        "file_path",
        "name",
        "hops IS NOT NULL AS reachable",
        "hops",
        "origin AS entry_id",
    )


def recursive_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directly or mutually recursive functions, grouped by strongly connected component."""
    graph = _build_call_graph(spark, data_dir)
    self_loops = graph.arcs.filter("source_id = target_id").selectExpr(
        "source_id AS id", "true AS loops"
    )
    recursive = strong_components(graph).join(self_loops, "id", "full")
    return graph.vertices.join(recursive, "id").selectExpr(
        "id",
        "file_path",
        "name",
        "coalesce(component, id) AS group_id",
        "coalesce(size, 1) AS group_size",
        "loops IS NOT NULL AS calls_itself",
    )

"""Control flow and data flow analyses that are more precise than the basic CFG and DFG edges.

Spark underestimates a node table's size because it uses the size of the source text. Joins with
node tables therefore use a sort-merge hint to prevent a broadcast. All of these joins match rows
within a single file, so they reuse the bucketing of the staged node table.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.ids import edge_id_key, node_id, uuid5
from codelattice.model import FUNCTION_TYPES
from codelattice.operators.classification import source_files
from codelattice.operators.control_flow import FLOW_COLUMNS, STEP_TYPES, control_flow
from codelattice.operators.flow_graphs import control_dependences
from codelattice.operators.groups import map_groups
from codelattice.operators.syntax import NodeColumn, has_type, parse_syntax_nodes
from codelattice.operators.variables import (
    ACCESS_COLUMNS,
    ACCESS_TYPES,
    ReachingBindings,
    compute_reaching_bindings,
    extract_variable_accesses,
)
from codelattice.session import sql_settings
from codelattice.sources.file_buckets import FileBuckets, parsing_tasks
from codelattice.sources.filesystem import (
    COMPACT_PARQUET,
    resolve_output_folder,
    scratch_folder,
)
from codelattice.sources.tables import read_checkout, read_merged_checkout

# Statements and names are a small fraction of all nodes, so each task can process more source text
# than when building the full graph.
_TEXT_EXPANSION_FACTOR = 4
# Allow joins on the file path plus other keys to reuse bucketing by file path alone.
_BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@contextmanager
def _staged_nodes(
    checkout: DataFrame, types: tuple[str, ...], **columns: NodeColumn
) -> Iterator[tuple[DataFrame, FileBuckets]]:
    """Yield the source files' staged node table and its buckets, valid until the context exits."""
    spark = checkout.sparkSession
    files = source_files(checkout)
    with scratch_folder(spark) as scratch, sql_settings(spark, _BUCKETED_JOIN_SETTINGS):
        buckets = FileBuckets(scratch, parsing_tasks(files, _TEXT_EXPANSION_FACTOR))
        files = buckets.deal(files)
        nodes = parse_syntax_nodes(
            files, "name", "ast_path", "line", types=types, **columns
        )
        nodes = nodes.withColumn("id", node_id("file_path", "ast_path")).drop(
            "ast_path"
        )
        yield buckets.stage(nodes), buckets


def _materialize_result(result: DataFrame) -> DataFrame:
    """Materialize a result so that it remains readable after the staged node table is deleted."""
    return resolve_output_folder(result.sparkSession).stage(result, **COMPACT_PARQUET)


def _with_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the id, type and line of each edge's ``source`` and ``target`` nodes."""
    for endpoint in ("source", "target"):
        endpoint_attributes = nodes.select(
            "file_path", "seq", "id", "type", "line"
        ).toDF(
            "file_path",
            endpoint,
            f"{endpoint}_id",
            f"{endpoint}_type",
            f"{endpoint}_line",
        )
        edges = edges.join(endpoint_attributes.hint("merge"), ["file_path", endpoint])
    return edges


def _select_functions(steps: DataFrame) -> DataFrame:
    functions = steps.filter(has_type(FUNCTION_TYPES)).selectExpr(
        "file_path", "seq AS flow_seq", "id AS function_id", "name AS function_name"
    )
    return functions.hint("merge")


def _select_function_edges(edges: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the edges inside functions, enriched with function and endpoint attributes."""
    is_function = has_type(FUNCTION_TYPES)
    exit_nodes = steps.filter(
        is_function | F.array_contains("filled_fields", "finalbody")
    ).withColumns(
        {
            "seq": -F.col("seq") - 1,
            "id": uuid5(F.concat("id", F.lit(":end"))),
            "type": F.when(is_function, "Exit").otherwise("FinallyEnd"),
            "line": F.lit(None),
        }
    )
    function_edges = edges.join(_select_functions(steps), ["file_path", "flow_seq"])
    return _with_endpoints(function_edges, steps.unionByName(exit_nodes))


def _is_exception_edge() -> Column:
    """Return whether an edge's ``kind`` indicates exceptional control flow."""
    return F.col("kind").isin("raise", "exception", "swallow")


def branching_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each function's control flow graph with branches, loops, jumps and exception handling.

    Edges reference node ids from ``extract_nodes``. Each graph starts at the function's node and
    ends at a synthetic 'Exit' node. All paths through a ``finally`` block merge at a synthetic
    'FinallyEnd' node. ``raised`` marks edges that are taken only on an exception.
    """
    with _staged_nodes(read_checkout(spark, data_dir), STEP_TYPES, **FLOW_COLUMNS) as (
        steps,
        buckets,
    ):
        edges = _select_function_edges(
            control_flow(steps, buckets.count), steps
        ).select(
            uuid5(edge_id_key("file_path", "source_id", "target_id", "kind")).alias(
                "id"
            ),
            *(
                "file_path",
                "function_id",
                "function_name",
                "kind",
                _is_exception_edge().alias("raised"),
            ),
            *("source_id", "source_type", "source_line"),
            *("target_id", "target_type", "target_line"),
        )
        return _materialize_result(edges)


def control_dependence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each branching step of a function to the steps directly control-dependent on it.

    Includes the service packages. Uses the control flow graph of ``branching_flow_edges``, keeping
    exception edges only for ``raise`` statements. ``scope_id`` is the function's id.
    """
    checkout = read_merged_checkout(spark, data_dir)
    with _staged_nodes(checkout, STEP_TYPES, **FLOW_COLUMNS) as (steps, buckets):
        source_types = steps.selectExpr("file_path", "seq AS source", "type").hint(
            "merge"
        )
        arcs = (
            control_flow(steps, buckets.count)
            .filter("kind != 'entry'")
            .join(source_types, ["file_path", "source"], "left")
            .filter(~_is_exception_edge() | (F.col("type") == "Raise"))
            .selectExpr(
                "file_path", "flow_seq", "source", "target", "-flow_seq - 1 AS exit"
            )
        )
        group_keys = ["file_path", "flow_seq"]
        schema = "source int, target int"
        dependences = map_groups(
            arcs, group_keys, [], control_dependences, schema, buckets.count
        )
        edges = _select_function_edges(dependences, steps).selectExpr(
            "file_path", "function_id AS scope_id", "source_id", "target_id"
        )
        return _materialize_result(edges)


def unreachable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that are unreachable from their function's entry point."""
    with _staged_nodes(read_checkout(spark, data_dir), STEP_TYPES, **FLOW_COLUMNS) as (
        steps,
        buckets,
    ):
        flow = control_flow(steps, buckets.count)
        reachable_steps = flow.filter("reachable").selectExpr(
            "file_path", "target AS seq"
        )
        return _materialize_result(
            steps.join(
                reachable_steps.hint("merge"), reachable_steps.columns, "left_anti"
            )
            .join(_select_functions(steps), ["file_path", "flow_seq"])
            .select("id", "file_path", "function_id", "function_name", "type", "line")
        )


@contextmanager
def _staged_data_flow(
    checkout: DataFrame, **more: NodeColumn
) -> Iterator[tuple[DataFrame, DataFrame, ReachingBindings]]:
    columns = FLOW_COLUMNS | ACCESS_COLUMNS | more
    with _staged_nodes(checkout, STEP_TYPES + ACCESS_TYPES, **columns) as (
        nodes,
        buckets,
    ):
        accesses = buckets.stage(buckets.deal(extract_variable_accesses(nodes)))
        flow = control_flow(nodes, buckets.count)
        yield nodes, accesses, compute_reaching_bindings(accesses, flow, nodes, buckets)


def reaching_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each read of a name to all bindings that can reach it, respecting scopes and branches.

    Bindings include all forms of assignment, parameters, imports, definitions and the targets of
    ``for``, ``with``, ``except`` and ``case``. Both endpoints are node ids from ``extract_nodes``.

    Each row with ``via`` 'flow' is one def-use link. A variable can have millions of links to or
    from nested functions, so these are stored compactly, keyed by ``variable_id``: each definition
    and each use has one row with ``via`` 'scope', and a definition is linked to a use if either is
    ``nested``. Use ``explode_links`` to expand them into pairs.
    """
    variable_id = uuid5(F.concat_ws(":", "file_path", "scope", "variable")).alias(
        "variable_id"
    )
    common_columns = "file_path", variable_id, F.col("variable").alias("name")
    with _staged_data_flow(read_checkout(spark, data_dir)) as (nodes, _, reaching):
        by_flow = _with_endpoints(reaching.by_flow, nodes).select(
            *common_columns,
            *("source_id", "source_type", "source_line", "target_id", "target_line"),
            F.lit("flow"),
            F.lit(False),
        )
        by_scope = reaching.by_scope.join(
            nodes.hint("merge"), ["file_path", "seq"]
        ).select(
            *common_columns,
            *(
                F.expr(f"if(is_read, NULL, {c}) AS definition_{c}")
                for c in ("id", "type", "line")
            ),
            *(F.expr(f"if(is_read, {c}, NULL) AS use_{c}") for c in ("id", "line")),
            F.lit("scope").alias("via"),
            "nested",
        )
        return _materialize_result(by_scope.union(by_flow))


def explode_links(links: DataFrame) -> DataFrame:
    """Expand ``reaching_definitions`` rows (e.g. for one file) into one row per def-use link."""
    uses = links.filter("definition_id IS NULL").selectExpr(
        "variable_id", "use_id", "use_line", "nested AS use_nested"
    )
    definitions = links.filter("use_id IS NULL").drop("use_id", "use_line")
    pairs = definitions.join(uses, "variable_id").filter("nested OR use_nested")
    return (
        links.filter("via = 'flow'").union(pairs.select(links.columns)).drop("nested")
    )


def unread_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused imports, and function parameters and local bindings that are never read.

    Other module-level and class-level names are excluded because external code may use them. Also
    excluded are ``__future__`` imports, ``x as x`` re-exports, and imports referenced by
    ``__all__`` or a string annotation.
    """
    checkout = read_checkout(spark, data_dir)
    is_exempt = NodeColumn("needed_unread")
    with _staged_data_flow(checkout, needed_unread=is_exempt) as (
        nodes,
        accesses,
        reaching,
    ):
        functions = _select_functions(nodes).withColumnRenamed("flow_seq", "scope")
        used_bindings = reaching.by_scope.filter("NOT is_read").select(
            "file_path", "seq"
        )
        used_bindings = used_bindings.union(
            reaching.by_flow.select("file_path", "source")
        )
        return _materialize_result(
            accesses.filter("effect IN ('bind', 'offer')")
            .join(used_bindings, used_bindings.columns, "left_anti")
            .join(nodes.hint("merge"), used_bindings.columns)
            .join(functions, ["file_path", "scope"], "left")
            .filter("if(type = 'alias', NOT needed_unread, function_name IS NOT NULL)")
            .selectExpr(
                "id", "file_path", "function_name", "variable AS name", "type", "line"
            )
        )

"""Derive AST, CFG, DFG and CALL edges from the node table.

A node has at most one incoming edge of each kind, so each kind is defined by a single expression
for the source node. AST and CALL sources are ancestors and need no shuffle. CFG and DFG sources use
per-file windows, which never hold more nodes than the parser already held in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codelattice.functions.evaluation import evaluate_once
from codelattice.functions.ids import edge_id_key, node_id, uuid5
from codelattice.functions.paths import leading_segments
from codelattice.model import ASSIGNMENT_TYPES, FUNCTION_TYPES
from codelattice.operators.syntax import (
    EXPRESSION_TYPES,
    NODE_TYPES,
    STATEMENT_TYPES,
    NodeColumn,
    has_type,
    nearest,
    parse_syntax_nodes,
)
from codelattice.sources.file_buckets import parsing_tasks

_FLOW_TYPES = STATEMENT_TYPES + EXPRESSION_TYPES

# The "holder" of a Name node is its nearest ancestor that is not an unpacking pattern.
_HOLDER_TYPES = tuple(kind for kind in NODE_TYPES if kind not in ("Tuple", "List"))
_IS_DEFINITION = f"context = 'Store' AND holder_type IN {ASSIGNMENT_TYPES}"


@dataclass(frozen=True)
class EdgeKind:
    """Specification for deriving one edge type from the node table.

    :param source: takes a tree's key columns and returns each node's source id, or null.
    :param node_types: node types to consider; empty means all types.
    :param columns: required node table columns.
    :param ancestor_ids: additional id columns, each mapped to SQL for that ancestor's depth.
    :param details: target node columns to include on the edge.
    """

    type: str
    source: Callable[[Sequence[str]], Column]
    node_types: Sequence[str] = ()
    columns: dict[str, NodeColumn] = field(default_factory=dict)
    ancestor_ids: dict[str, str] = field(default_factory=dict)
    details: Sequence[str] = ()


def _last_non_null_before(
    value: Column | str, keys: Sequence[str], order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(window)


def _previous_flow_node(keys: Sequence[str]) -> Column:
    is_flow = has_type(_FLOW_TYPES)
    return F.when(
        is_flow, _last_non_null_before(F.when(is_flow, F.col("id")), keys, "seq")
    )


def _latest_assignment(keys: Sequence[str]) -> Column:
    # Definitions apply from the start of their statement, so "z = h(z)" reads its own definition.
    effective_seq = F.expr(f"if({_IS_DEFINITION}, holder_seq, seq)")
    is_read = F.expr("context = 'Load'")
    return F.when(
        is_read, _last_non_null_before("assignment_id", [*keys, "name"], effective_seq)
    )


# From the parent to each of its children.
AST = EdgeKind(
    "AST",
    source=lambda keys: F.col("parent_id"),
    columns={"depth": NodeColumn("depth")},
    ancestor_ids={"parent_id": "nullif(depth, 0) - 1"},
)

# From each statement or expression to the next in pre-order.
CFG = EdgeKind("CFG", source=_previous_flow_node, node_types=_FLOW_TYPES)

# From the most recent assignment to a name, regardless of scope, to a read of it in the same file.
DFG = EdgeKind(
    "DFG",
    source=_latest_assignment,
    node_types=["Name"],
    columns={
        "name": NodeColumn("name"),
        "context": NodeColumn("context"),
        **{
            f"holder_{name}": nearest(_HOLDER_TYPES, name)
            for name in ("type", "seq", "depth")
        },
    },
    ancestor_ids={"assignment_id": f"if({_IS_DEFINITION}, holder_depth, NULL)"},
    details=["name"],
)

# From the innermost enclosing function to the call site.
CALL = EdgeKind(
    "CALL",
    source=lambda keys: F.col("caller_id"),
    node_types=["Call"],
    columns={
        "callee": NodeColumn("callee"),
        "caller_depth": nearest(FUNCTION_TYPES, "depth"),
    },
    ancestor_ids={"caller_id": "if(type = 'Call', caller_depth, NULL)"},
    details=["callee"],
)

ALL_KINDS = (AST, CFG, DFG, CALL)


def _required_columns(kinds: Sequence[EdgeKind]) -> dict[str, NodeColumn]:
    return {name: column for kind in kinds for name, column in kind.columns.items()}


def _ancestor_id_columns(kinds: Sequence[EdgeKind]) -> dict[str, Column]:
    """Build node and ancestor id columns, using AST path prefixes to avoid a join."""
    return {"id": node_id("file_path", "ast_path")} | {
        name: node_id("file_path", leading_segments("ast_path", F.expr(f"{depth} + 1")))
        for kind in kinds
        for name, depth in kind.ancestor_ids.items()
    }


def nodes_with_ids(
    files: DataFrame, *attributes: str, kinds: Sequence[EdgeKind] = (), **options
) -> DataFrame:
    """Return the ``parse_syntax_nodes`` table with ``id`` and the columns required by ``kinds``."""
    nodes = parse_syntax_nodes(
        files, "ast_path", *attributes, **options, **_required_columns(kinds)
    )
    return nodes.withColumns(_ancestor_id_columns(kinds))


def _edge_id() -> Column:
    return uuid5(edge_id_key("file_path", "source_id", "target_id", "type"))


def build_edges(nodes: DataFrame, kind: EdgeKind) -> DataFrame:
    """Build edges of one kind from the output of ``nodes_with_ids``."""
    candidate_nodes = (
        nodes.filter(has_type(kind.node_types)) if kind.node_types else nodes
    )
    return (
        candidate_nodes.withColumn("source_id", kind.source(["file_path"]))
        .withColumn("type", F.lit(kind.type))
        .selectExpr("file_path", "source_id", "id AS target_id", "type", *kind.details)
        .withColumn("source_id", evaluate_once(F.col("source_id")))
        .filter("source_id IS NOT NULL")
        .select(_edge_id().alias("id"), "*")
    )


def graph_elements(
    files: DataFrame,
    *attributes: str,
    keys: Sequence[str] = ("file_path",),
    tasks: int | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Build all nodes and edges in one pass, for each file or file version identified by ``keys``.

    Rows contain the keys, ``element`` ('node' or 'edge'), ``id``, ``type``, and the ``seq`` of the
    node or edge target. Edges also have ``source_id``, ``target_id`` and ``callee``. Nodes have a
    ``node`` struct with the ``attributes`` and any columns added by ``parse_syntax_nodes`` options.
    The only shuffle happens before ids are generated. The output stays partitioned by file, so
    validating a file's graph or comparing its versions needs no further shuffle. Each node row is
    adjacent to its incoming edges.

    :param tasks: number of partitions; defaults to ``parsing_tasks(files)``.
    :param stage: materializes the nodes, which are compact without ids, so that repeated reads of
        the result do not reparse files. Storing them in ``tasks`` buckets avoids shuffling them.
    """
    required_cols = _required_columns(ALL_KINDS)
    tasks = tasks or parsing_tasks(files)
    if stage or tasks > files.sparkSession.sparkContext.defaultParallelism:
        files = files.repartition(tasks, "file_path")
    nodes = parse_syntax_nodes(
        files, "ast_path", *attributes, keys=keys, **options, **required_cols
    )
    nodes = (stage(nodes) if stage else nodes).repartition(tasks, "file_path")
    internal_cols = {"seq", "type", "ast_path", *keys, *required_cols}.difference(
        attributes
    )
    node_struct = F.struct(
        [name for name in nodes.columns if name not in internal_cols]
    )
    incoming_edges_expr = ", ".join(
        f"'edge', `{kind.type}`, id, '{kind.type}', {'callee' if kind is CALL else 'NULL'}, NULL"
        for kind in ALL_KINDS
    )
    elements_expr = f"""
        stack({len(ALL_KINDS) + 1}, {incoming_edges_expr}, 'node', NULL, NULL, type, NULL, node)
        AS (element, source_id, target_id, type, callee, node)
    """
    return (
        nodes.withColumns(
            _ancestor_id_columns(ALL_KINDS)
            | {"node": node_struct if attributes else F.lit(None)}
        )
        .withColumn(DFG.type, DFG.source(keys))
        .sortWithinPartitions(*keys, "seq")
        .withColumns(
            {kind.type: kind.source(keys) for kind in ALL_KINDS if kind is not DFG}
        )
        .selectExpr(*keys, "seq", "id", elements_expr)
        .filter("element = 'node' OR source_id IS NOT NULL")
        .withColumn("id", F.coalesce(_edge_id(), "id"))
    )


def count_elements(files: DataFrame, per_file: Sequence[str]) -> DataFrame:
    """Count each file's nodes and edges by kind, retaining ``error_type`` and ``per_file`` columns.

    Counting needs no ids, and only DFG edges depend on node order. All nodes except Name nodes
    are therefore pre-aggregated in the parsing task, before the shuffle.
    """
    caller = nearest(FUNCTION_TYPES)
    nodes = parse_syntax_nodes(
        files, per_file=per_file, failures=True, caller=caller, **DFG.columns
    )
    file_cols = (*per_file, "error_type")
    name_node_cols = (
        F.expr(f"if(type = 'Name', {c}, NULL) AS {c}") for c in ("seq", *DFG.columns)
    )
    return (
        nodes.groupBy("file_path", *file_cols, *name_node_cols)
        .agg(
            F.count("type").alias("nodes"),
            F.count_if(has_type(_FLOW_TYPES)).alias("flow_nodes"),
            F.expr("count_if(type = 'Call' AND caller IS NOT NULL) AS calls"),
        )
        .withColumn("assignment_id", F.expr(f"if({_IS_DEFINITION}, seq, NULL)"))
        .withColumn("assignment", DFG.source(["file_path"]))
        .groupBy("file_path")
        .agg(
            *(F.max(name).alias(name) for name in file_cols),
            F.expr("sum(nodes) AS nodes"),
            F.expr("greatest(sum(nodes) - 1, 0) AS ast_edges"),
            F.expr("greatest(sum(flow_nodes) - 1, 0) AS cfg_edges"),
            F.expr("count(assignment) AS dfg_edges"),
            F.expr("sum(calls) AS call_edges"),
        )
    )

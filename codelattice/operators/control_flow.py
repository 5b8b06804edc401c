"""Statement-level control flow, derived from the node table with per-file window functions.

A *step* is a statement, an ``except`` clause or a ``case``. For a compound statement it represents
the header, such as the condition of an ``if``. Each module, class and function has its own control
flow graph, with its own node as the entry. Scope exits and the ends of ``finally`` blocks have no
AST node, so they get the synthetic id ``-seq - 1``, using the ``seq`` of the node they terminate.

Block entry edges follow from parent-child relationships. Exit edges depend on all enclosing blocks,
so each step gets a stack of *frames*, one per enclosing block. A frame holds the target for each
kind of control transfer at that level, or null to defer to the next enclosing frame.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codelattice.model import FUNCTION_TYPES
from codelattice.operators.flow_graphs import feasible_edges
from codelattice.operators.groups import map_groups
from codelattice.operators.syntax import (
    STATEMENT_TYPES,
    NodeColumn,
    enclosing_ancestors,
    has_type,
    nearest,
)

_CLAUSES = ("ExceptHandler", "match_case")
STEP_TYPES = STATEMENT_TYPES + _CLAUSES
FLOW_BODIES = tuple(f"{kind}.body" for kind in ("Module", "ClassDef", *FUNCTION_TYPES))

# Node table columns required by ``control_flow``.
FLOW_COLUMNS = {
    "parent_seq": NodeColumn("parent_seq"),
    "slot": NodeColumn("slot"),
    "filled_fields": NodeColumn("filled_fields"),
    "always_entered": NodeColumn("always_entered"),
    "flow_seq": nearest(FLOW_BODIES),
    "outer_steps": enclosing_ancestors(STEP_TYPES),
    "may_be_swallowed": nearest(STEP_TYPES, "may_swallow"),
}

_LOOPS = ("For", "AsyncFor", "While")
_TRIES = ("Try", "TryStar")
_JUMPS = ("Return", "Raise", "Break", "Continue")
_CONDITIONALS = ("If", *_LOOPS)
_WRAPPERS = ("With", "AsyncWith", "Match", *_TRIES)
_NO_IMPLICIT_RAISE = (
    "Pass",
    "Break",
    "Continue",
    "Global",
    "Nonlocal",
    "Raise",
    *_TRIES,
)

_FRAME_SQL = f"""
    named_struct(
        'seq', seq,
        'on_next', CASE
            WHEN field IN ('handlers', 'cases') THEN first_final
            WHEN sibling IS NOT NULL THEN sibling
            WHEN parent_type IN {_LOOPS} AND field = 'body' THEN parent_seq
            WHEN parent_type IN {_TRIES} AND field = 'body' THEN coalesce(first_else, first_final)
            WHEN field = 'finalbody' OR parent_seq = flow_seq THEN -parent_seq - 1
            ELSE first_final END,
        'on_loop_jump', if(parent_type IN {_LOOPS} AND field = 'body', parent_seq, NULL),
        'on_error', if(field = 'body', first_handler, NULL),
        'swallows', may_be_swallowed IS TRUE,
        'on_exit', if(parent_seq = flow_seq, -parent_seq - 1, NULL),
        'cleanup', if(field = 'finalbody', NULL, first_final),
        'cleanup_end', -parent_seq - 1
    )
"""


class _ExitRule(NamedTuple):
    """SQL expressions for one exit from a step: condition, transfer mode, edge kind and source.

    ``after`` is a step that must already have been reached through normal control flow.
    """

    condition: str
    mode: str = "'next'"
    kind: str = "'next'"
    point: str = "seq"
    after: str = "int(NULL)"


_MAY_RAISE = f"type NOT IN {('ExceptHandler', *_NO_IMPLICIT_RAISE)}"
_UNMATCHED = "type = 'ExceptHandler' AND is_last AND can_fail"
_EXIT_RULES = (
    _ExitRule(f"type NOT IN {_JUMPS + _CONDITIONALS + _WRAPPERS + _CLAUSES}"),
    _ExitRule(f"type IN {_JUMPS}", mode="lower(type)", kind="lower(type)"),
    _ExitRule(f"type IN {_CONDITIONALS} AND NOT has_else AND can_fail", kind="'false'"),
    _ExitRule("type = 'match_case' AND is_last AND can_fail", kind="'false'"),
    _ExitRule(_UNMATCHED, mode="'raise'", kind="'false'"),
    _ExitRule("own_final IS NOT NULL", point="-seq - 1", after="own_final"),
    _ExitRule(
        f"""type = 'Assert' OR {_MAY_RAISE}
            AND exists(frames, f -> f.on_error IS NOT NULL OR f.cleanup IS NOT NULL)""",
        mode="'raise'",
        kind="'exception'",
    ),
    _ExitRule(
        f"{_MAY_RAISE} OR type = 'Raise' OR {_UNMATCHED}",
        mode="'swallow'",
        kind="if(type = 'ExceptHandler', 'false', 'swallow')",
    ),
)


def _with_siblings(steps: DataFrame) -> DataFrame:
    """Add each step's adjacent siblings and the first step of each of its parent's other blocks."""
    parent_window = Window.partitionBy("file_path", "parent_seq").orderBy("seq")
    full_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sibling_cols = {
        name: F.when(
            shift("slot").over(parent_window) == F.col("slot"),
            shift("seq").over(parent_window),
        )
        for name, shift in (("elder", F.lag), ("sibling", F.lead))
    }
    block_fields = {
        "first_else": "orelse",
        "first_handler": "handlers",
        "first_final": "finalbody",
    }
    block_start_cols = {
        name: F.min(F.expr(f"if(field = '{field}', seq, NULL)")).over(full_window)
        for name, field in block_fields.items()
    }
    return (
        steps.withColumn("parent_type", F.substring_index("slot", ".", 1))
        .withColumn("field", F.substring_index("slot", ".", -1))
        .withColumns(sibling_cols | block_start_cols)
    )


def _entry_routes(steps: DataFrame) -> DataFrame:
    """Build routes from each header into its blocks, and from an unmatched clause to the next."""
    is_entry = f"""
        CASE WHEN field = 'cases' THEN true
             WHEN field = 'handlers' THEN elder IS NOT NULL
             ELSE elder IS NULL AND (field = 'body' OR parent_type NOT IN {_TRIES}) END
    """
    kind_expr = f"""
        CASE WHEN field IN ('handlers', 'cases') THEN if(elder IS NULL, 'next', 'false')
             WHEN parent_seq = flow_seq THEN 'entry'
             WHEN field = 'orelse' THEN 'false'
             WHEN parent_type IN {_WRAPPERS} THEN 'next'
             ELSE 'true' END AS kind
    """
    return steps.filter(is_entry).selectExpr(
        "file_path",
        "flow_seq",
        "array(coalesce(elder, parent_seq)) AS sources",
        "array(seq) AS targets",
        kind_expr,
    )


def _with_frames(steps: DataFrame) -> DataFrame:
    """Collect each step's ``frames``, one per nesting level, innermost first."""
    levels = F.expr(
        "explode(array_prepend(filter(outer_steps, s -> s > flow_seq), seq))"
    )
    # In pre-order, the step that defines a level precedes all of its descendants.
    subtree_window = Window.partitionBy("file_path", "level").orderBy("seq")
    full_window = subtree_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frame = F.first("frame").over(full_window)
    finally_start = F.min(F.expr("if(parent_seq = level, first_final, NULL)")).over(
        full_window
    )
    flag_exprs = (
        "array_contains(filled_fields, 'orelse') AS has_else",
        "always_entered IS NOT TRUE AS can_fail",
        "sibling IS NULL AS is_last",
    )
    return (
        steps.withColumn("frame", F.expr(_FRAME_SQL))
        .withColumn("level", levels)
        .withColumns({"frame": frame, "final": finally_start})
        .groupBy("file_path", "seq", "flow_seq", "type", *map(F.expr, flag_exprs))
        .agg(
            F.sort_array(F.collect_list("frame"), asc=False).alias("frames"),
            F.expr("min(final) FILTER (WHERE level = seq) AS own_final"),
        )
    )


def _exit_routes(steps: DataFrame) -> DataFrame:
    """Build each step's outgoing routes, passing through any intervening ``finally`` blocks."""
    exit_rules_expr = f"""
        stack({len(_EXIT_RULES)}, {", ".join(sql for rule in _EXIT_RULES for sql in rule)})
        AS (applies, mode, kind, point, after)
    """
    frame_targets = """
        transform(frames, f -> CASE WHEN mode = 'next' THEN f.on_next
                                    WHEN mode = 'return' THEN f.on_exit
                                    WHEN mode IN ('break', 'continue') THEN f.on_loop_jump
                                    ELSE coalesce(f.on_error, f.on_exit) END)
    """
    first_target_level = (
        "int(array_position(transform(stops, stop -> stop IS NOT NULL), true)) - 1"
    )
    # Any context manager between a step and its handler may suppress the exception.
    levels = """
        if(mode = 'swallow', transform(frames, (f, i) -> if(f.swallows AND i < first_stop, i, -1)),
                             array(first_stop))
    """
    # After a break or a suppressed exception, execution resumes after the loop or ``with`` block.
    resume_target = (
        "filter(frames, (f, i) -> i > level AND f.on_next IS NOT NULL)[0].on_next"
    )
    route_target = f"if(mode IN ('break', 'swallow'), {resume_target}, stops[level])"
    cleanup_frames = "filter(frames, (f, i) -> mode != 'next' AND i < level AND f.cleanup IS NOT NULL)"
    return (
        _with_frames(steps)
        .selectExpr("file_path", "flow_seq", "frames", exit_rules_expr)
        .filter("applies")
        .withColumn("stops", F.expr(frame_targets))
        .withColumn("first_stop", F.expr(first_target_level))
        .withColumn("level", F.explode(F.expr(levels)))
        .filter("level >= 0")
        .withColumn("passed", F.expr(cleanup_frames))
        .withColumn("sources", F.expr("array_prepend(passed.cleanup_end, point)"))
        .withColumn("targets", F.expr(f"array_append(passed.cleanup, {route_target})"))
        .select("file_path", "flow_seq", "sources", "targets", "kind", "mode", "after")
    )


def control_flow(nodes: DataFrame, num_partitions: int) -> DataFrame:
    """Build control flow edges ``file_path, flow_seq, source, target, kind`` from a node table.

    ``reachable`` indicates whether the source is reachable. ``nodes`` must contain FLOW_COLUMNS and
    is read twice. Edge kinds are 'entry', 'next', 'true', 'false', 'break', 'continue', 'return'
    and 'raise', plus 'exception' from an ``assert`` or any step inside a ``try``, and 'swallow'
    from a step inside a ``with`` to the block's successor, unless its context managers are known
    not to suppress exceptions. Other steps get no edges for exceptions they might raise.

    :param num_partitions: number of partitions to distribute the files across. No shuffle is needed
        if the nodes are already stored in that many buckets.
    """
    steps = _with_siblings(
        nodes.filter(has_type(STEP_TYPES)).repartition(num_partitions, "file_path")
    )
    routes = _exit_routes(steps).unionByName(
        _entry_routes(steps), allowMissingColumns=True
    )
    schema = "source int, target int, kind string, reachable boolean"
    return map_groups(
        routes, ["file_path", "flow_seq"], [], feasible_edges, schema, num_partitions
    )

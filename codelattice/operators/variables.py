"""Variable access extraction, scope resolution and reaching definitions analysis."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codelattice.model import FUNCTION_TYPES
from codelattice.operators.control_flow import FLOW_BODIES, STEP_TYPES
from codelattice.operators.groups import map_groups
from codelattice.operators.syntax import (
    NodeColumn,
    enclosing_ancestors,
    has_type,
    nearest,
)
from codelattice.sources.file_buckets import FileBuckets

_COMPREHENSIONS = ("ListComp", "SetComp", "DictComp", "GeneratorExp")
_FRAME_BODY_SLOTS = (*FLOW_BODIES, "Lambda.body")
_NAMED_BINDING_TYPES = (
    *FUNCTION_TYPES,
    "ClassDef",
    "arg",
    "ExceptHandler",
    "MatchAs",
    "MatchStar",
)
_TYPE_PARAMETERS = ("TypeVar", "ParamSpec", "TypeVarTuple")
_CONDITIONAL_CONTEXTS = ("BoolOp", "IfExp.body", "IfExp.orelse", *_COMPREHENSIONS)
_DECLARATIONS = ("Global", "Nonlocal")

ACCESS_TYPES = (
    "Name",
    "alias",
    "MatchMapping",
    *_DECLARATIONS,
    *_NAMED_BINDING_TYPES,
    *_TYPE_PARAMETERS,
)

# Node table columns required by ``extract_variable_accesses``, in addition to FLOW_COLUMNS.
ACCESS_COLUMNS = {
    **{name: NodeColumn(name) for name in ("name", "names", "bound_as", "context")},
    **{name: NodeColumn(name) for name in ("scopes", "last_seq")},
    "activation": nearest(_FRAME_BODY_SLOTS),
    "running_in": nearest(
        [slot for slot in _FRAME_BODY_SLOTS if slot != "ClassDef.body"]
    ),
    "classes": enclosing_ancestors(["ClassDef.body"]),
    "signature_of": nearest([f"{kind}.args" for kind in (*FUNCTION_TYPES, "Lambda")]),
    "bound_after": nearest(
        ["NamedExpr.target", "withitem", "match_case.pattern"], "last_seq"
    ),
    "annotated": nearest(["AnnAssign.target"], "filled_fields"),
    "skippable_in": nearest(_CONDITIONAL_CONTEXTS),
    "starts_loop": nearest(["For.iter", "AsyncFor.iter"]),
}

_END_OF_STEP = 2**31 - 1
# Sentinel binding for an unbound variable.
_UNBOUND = -1

_VARIABLE_NAMES_SQL = """
    CASE WHEN type IN ('Global', 'Nonlocal') THEN names
         WHEN type = 'alias' THEN array(coalesce(bound_as, substring_index(name, '.', 1)))
         ELSE array(coalesce(bound_as, name)) END
"""

# 'offer' is a conditional binding: it may not execute, so it does not kill earlier bindings.
_EFFECTS_SQL = """
    CASE WHEN type IN ('Global', 'Nonlocal') THEN array(lower(type))
         WHEN context = 'Load' THEN array('read')
         WHEN context = 'Del' THEN array('unbind')
         WHEN slot = 'AugAssign.target' THEN array('read', 'bind')
         WHEN slot = 'AnnAssign.target' AND NOT array_contains(annotated, 'value')
             THEN array('declare')
         WHEN slot = 'NamedExpr.target' AND skippable_in IS NOT NULL THEN array('offer')
         ELSE array('bind') END
"""

# Evaluation order within a step: most statements evaluate all subexpressions before binding.
_ACCESS_ORDER_SQL = f"""
    CASE WHEN effect = 'read' OR startswith(type, 'Match') THEN 2 * seq
         ELSE coalesce(2 * bound_after + 1, {_END_OF_STEP}) END AS moment
"""

_SCOPES_SQL = """
    CASE WHEN type = 'arg' THEN array(signature_of)
         WHEN slot = 'NamedExpr.target' THEN filter(scopes, scope -> scope <= activation)
         ELSE scopes END AS scopes
"""


def extract_variable_accesses(nodes: DataFrame) -> DataFrame:
    """Return each variable read, binding and deletion, with the ``scope`` that owns the variable.

    Name resolution follows Python's rules: use the innermost scope that binds the name, skip outer
    class scopes, and honor ``global`` and ``nonlocal``. All other names resolve to the module. A
    class body reads the module's variable while its own is unbound, which is emitted as a second,
    ``fallback`` read.

    ``in_flow`` is true if the access runs at a known ``step`` of the owning scope, including reads
    in a class body. ``on_entry`` is true if it runs once on loop entry rather than on every
    iteration. For a name bound by an ``except`` clause, ``until`` is the clause's last node, after
    which the name is unbound.
    """
    step_sql = f"if(type IN {STEP_TYPES}, seq, outer_steps[0])"
    accesses = (
        nodes.filter(has_type(ACCESS_TYPES))
        .withColumn("variable", F.explode(F.expr(_VARIABLE_NAMES_SQL)))
        .withColumn("effect", F.explode(F.expr(_EFFECTS_SQL)))
        .filter("variable != '*'")
        .selectExpr(
            *("file_path", "seq", "variable", "effect", "running_in", "classes"),
            _ACCESS_ORDER_SQL,
            _SCOPES_SQL,
            f"{step_sql} AS step",
            "starts_loop IS NOT NULL AS on_entry",
            "if(type = 'ExceptHandler', last_seq, NULL) AS until",
            "if(type = 'arg', signature_of, activation) AS activation",
            "if(type = 'arg', signature_of = outer_steps[0], activation = flow_seq) AS has_flow",
            "array_min(filter(classes, class -> class > running_in)) AS class_step",
        )
    )
    owning_scopes = (
        accesses.filter("effect != 'read'")
        .groupBy("file_path", F.col("scopes")[0].alias("scope"), "variable")
        .agg(
            F.expr("any(effect = 'global') AS is_global"),
            F.expr("any(effect = 'nonlocal') AS is_nonlocal"),
        )
        .filter("NOT is_nonlocal")
    )
    group_keys = [
        name for name in accesses.columns if name not in ("scopes", "classes")
    ]
    is_class_body_read = (
        "effect = 'read' AND scope = running_in AND class_step IS NOT NULL"
    )
    return (
        accesses.filter("effect IN ('read', 'bind', 'offer', 'unbind')")
        .withColumn("scope", F.explode("scopes"))
        .withColumn("is_class", F.array_contains("classes", F.col("scope")))
        .filter("NOT is_class OR scope = array_max(scopes)")
        .join(owning_scopes.hint("merge"), ["file_path", "scope", "variable"], "left")
        .filter("is_global IS NOT NULL OR scope = 0")
        .groupBy(group_keys)
        .agg(
            F.expr(
                "max_by(if(is_global, 0, scope), array(abs(scope), scope)) AS owner"
            ),
            F.expr("any(is_class AND NOT is_global) AS in_class"),
        )
        .withColumn(
            "may_fall_back", F.expr("effect = 'read' AND in_class AND owner > 0")
        )
        .selectExpr(
            "*", "explode(if(may_fall_back, array(owner, 0), array(owner))) AS scope"
        )
        .selectExpr(
            *("file_path", "scope", "variable", "seq", "effect", "moment", "until"),
            f"if({is_class_body_read}, class_step, step) AS step",
            f"on_entry AND NOT ({is_class_body_read}) AS on_entry",
            f"has_flow AND scope = activation OR {is_class_body_read} AS in_flow",
            "scope != owner AS fallback",
        )
    )


class _Scope:
    """Control flow arcs and variable accesses of one scope.

    A set of bindings is encoded as an integer bitset with one bit field per variable.
    """

    def __init__(self, rows: Iterator[tuple]):
        self.successors = defaultdict(list)
        self.accesses = defaultdict(list)
        self.bindings = defaultdict(lambda: [_UNBOUND])
        self.reaching = defaultdict(int)
        except_clauses = []
        for (
            step,
            on_entry,
            _,
            effect,
            seq,
            variable,
            until,
            target,
            propagation_mode,
        ) in rows:
            if target is not None:
                self.successors[step].append((target, on_entry, propagation_mode))
                continue
            variable_bindings = self.bindings[variable]
            self.accesses[step, on_entry].append(
                (effect, seq, variable, len(variable_bindings))
            )
            if effect in ("bind", "offer"):
                variable_bindings.append(seq)
            if until is not None:
                except_clauses.append((range(seq + 1, until + 1), variable))
        widths = map(len, self.bindings.values())
        self.offsets = dict(zip(self.bindings, accumulate(widths, initial=0)))

        self.clauses_around, points = defaultdict(list), sorted(
            self.successors, key=_point_to_node
        )
        for body, variable in except_clauses:
            start, stop = (
                bisect_left(points, n, key=_point_to_node)
                for n in (body.start, body.stop)
            )
            for point in points[start:stop]:
                self.clauses_around[point].append((body, variable))

    def _field(self, state: int, variable: str) -> int:
        return (state >> self.offsets[variable]) & (
            (1 << len(self.bindings[variable])) - 1
        )

    def run(self, step: int, on_entry: bool, state: int) -> int:
        """Return the binding state after a step, recording the bindings that reach its reads."""
        for effect, seq, variable, index in self.accesses.get((step, on_entry), ()):
            old_mask = self._field(state, variable)
            if effect == "read":
                self.reaching[seq, variable] |= old_mask
            else:
                new_mask = {
                    "bind": 1 << index,
                    "offer": old_mask | 1 << index,
                    "unbind": 1,
                }[effect]
                state ^= (old_mask ^ new_mask) << self.offsets[variable]
        return state

    def leave(self, step: int, target: int, state: int) -> int:
        """Unbind the exception variables of the ``except`` clauses that an arc exits."""
        for body, variable in self.clauses_around.get(step, ()):
            if _point_to_node(target) not in body:
                state ^= (self._field(state, variable) ^ 1) << self.offsets[variable]
        return state


def _point_to_node(point: int) -> int:
    return max(point, -point - 1)


def _solve_scope(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Iterate reaching definitions to a fixed point, storing state only at merge points."""
    scope = _Scope(rows)
    in_degree = Counter(arc[0] for arcs in scope.successors.values() for arc in arcs)
    # The entry node has the lowest step number, apart from synthetic points, which are negative.
    entry = min((step for step in scope.successors if step >= 0), default=0)
    merged_states = {}
    worklist = [(entry, sum(1 << offset for offset in scope.offsets.values()))]
    while worklist:
        step, in_state = heappop(worklist)
        if merged_states.get(step, in_state) != in_state:
            continue
        out_state = scope.run(step, False, in_state)
        for target, on_entry, propagation_mode in scope.successors[step]:
            state = {
                "before": in_state,
                "after": out_state,
                "either": in_state | out_state,
            }[propagation_mode]
            state = scope.leave(step, target, state)
            state = scope.run(target, True, state) if on_entry else state
            if in_degree[target] > 1:
                state |= merged_states.get(target, 0)
                if merged_states.get(target) == state:
                    continue
                merged_states[target] = state
            heappush(worklist, (target, state))

    for (seq, variable), mask in scope.reaching.items():
        while mask:
            index = mask.bit_length() - 1
            mask ^= 1 << index
            yield variable, scope.bindings[variable][index], seq


class ReachingBindings(NamedTuple):
    """Reaching definitions results. Both tables have ``file_path``, ``scope`` and ``variable``.

    ``by_flow`` links a binding ``source`` to a read ``target`` if a control flow path in the scope
    connects them with no intervening binding. A nested function can run at any time, so its reads
    see all bindings of an outer variable, and its bindings reach all reads. To avoid materializing
    all those pairs, ``by_scope`` lists each participating access ``seq`` with ``is_read`` and
    ``nested`` flags.
    """

    by_flow: DataFrame
    by_scope: DataFrame


def compute_reaching_bindings(
    accesses: DataFrame, flow: DataFrame, nodes: DataFrame, buckets: FileBuckets
) -> ReachingBindings:
    """Compute the bindings that reach each read, per scope.

    The result is staged in the same ``buckets`` as the accesses and nodes, for bucketed joins.
    """
    # An exhausted loop or unmatched handler binds nothing; a failing step may or may not bind.
    propagation_sql = """
        CASE WHEN kind = 'false' AND type IN ('For', 'AsyncFor', 'ExceptHandler') THEN 'before'
             WHEN kind = 'false' AND type = 'match_case' THEN 'either'
             WHEN kind IN ('exception', 'swallow') THEN 'either'
             ELSE 'after' END AS carries
    """
    is_forward_arc = "greatest(source, -source - 1) < target AS on_entry"
    source_types = nodes.selectExpr("file_path", "seq AS source", "type").hint("merge")
    arcs = flow.join(source_types, ["file_path", "source"], "left").selectExpr(
        "file_path",
        "flow_seq AS scope",
        "source AS step",
        is_forward_arc,
        "target",
        propagation_sql,
    )
    flow_accesses = accesses.filter("in_flow").select(
        "file_path",
        "scope",
        "step",
        "on_entry",
        "moment",
        "effect",
        "seq",
        "variable",
        "until",
    )
    solution = map_groups(
        flow_accesses.unionByName(arcs, allowMissingColumns=True),
        keys=["file_path", "scope"],
        order=["moment", "seq"],
        function=_solve_scope,
        schema="variable string, source int, target int",
        tasks=buckets.count,
    )
    solution = buckets.stage(buckets.deal(solution))

    access_keys = ["file_path", "scope", "seq"]
    unbound_reads = solution.filter(f"source = {_UNBOUND} AND scope > 0").hint("merge")
    unused_fallbacks = accesses.filter("fallback").join(
        unbound_reads.selectExpr("file_path", "target AS seq"),
        ["file_path", "seq"],
        "left_anti",
    )
    unused_fallbacks = unused_fallbacks.select(access_keys).hint("merge")
    by_flow = solution.filter(f"source != {_UNBOUND}").withColumnRenamed(
        "target", "seq"
    )
    by_flow = by_flow.join(
        unused_fallbacks, access_keys, "left_anti"
    ).withColumnRenamed("seq", "target")

    def any_access_sql(condition: str) -> str:
        return f"any({condition}) OVER (PARTITION BY file_path, scope, variable)"

    def has_link_sql(condition: str) -> str:
        return f"if(nested, {any_access_sql(condition)}, {any_access_sql(f'{condition} AND nested')})"

    is_linked = f"if(is_read, {has_link_sql('NOT is_read')}, {has_link_sql('is_read')})"
    by_scope = (
        accesses.filter("effect != 'unbind'")
        .join(unused_fallbacks, access_keys, "left_anti")
        .selectExpr(
            *access_keys,
            "variable",
            "effect = 'read' AS is_read",
            "NOT in_flow AS nested",
        )
        .withColumn("is_linked", F.expr(is_linked))
    )
    return ReachingBindings(by_flow, by_scope.filter("is_linked").drop("is_linked"))

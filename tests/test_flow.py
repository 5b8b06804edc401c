"""Tests for control flow and reaching definitions, validated against execution traces."""

import inspect
import re
import sys
from collections import defaultdict
from contextlib import nullcontext, suppress
from itertools import pairwise
from random import Random

import pytest

from codelattice.plans.code.flow import (
    explode_links,
    branching_flow_edges,
    control_dependence_edges,
    reaching_definitions,
    unreachable_statements,
    unread_bindings,
)
from tests.support.brute_force import load_checkout, shortest_distances
from tests.support.tables import (
    assert_same_rows,
    collect,
    parametrize_jobs,
    read_rows,
    write_checkout,
)

JUMPS_SOURCE = """\
def f(items):
    for item in items:
        if item:
            continue
        try:
            break
        finally:
            pass
    else:
        return 1
    while True:
        match item:
            case 1:
                raise Stop
            case _:
                pass
    unreachable()
"""

SCOPES_SOURCE = """\
import os.path, json as j
x = 1
x = 2
def outer(p, q=x):
    global counter
    counter = p
    y: int
    y = x
    def inner():
        nonlocal y
        y = q
    del p
    return y, p, len
class C:
    x = 3
    squares = [x for x in x]
    def method(self):
        return x, os
if (m := j) and (m := counter):
    with m as a, a as b:
        b += b
f = lambda x: x
match f:
    case {"k": [first, *more], **rest} if first:
        more, rest
for n in x:
    pass
else:
    n
"""

UNUSED_BINDINGS_SOURCE = """\
import os, sys
EXPORTED = 1
class C:
    attribute = 2
def f(used, spare):
    lost = kept = used
    return lambda: (kept, sys)
"""

SCOPE_EDGE_CASES_SOURCE = """\
import os
class A:
    os = os
x = 1
class B:
    y = x
    z = [x for _ in y]
x = 2
T = 1
def generic[T](a: T, b=T):
    return T
def swallowed():
    x = None
    with suppress(E):
        x = g()
    return x
def handled():
    try:
        g()
    except E as e:
        h(e)
    return e
def nested(os):
    class C:
        before = os
        os = 1
        after = os
"""

IMPLICIT_USES_SOURCE = """\
from __future__ import annotations
import spare, listed, added, quoted
from m import public as public
__all__ = ["listed"]
__all__.append("added")
value: "list[quoted.Thing]" = "spare"
"""

DEAD_CODE_SOURCE = """\
def swallowed(d):
    with suppress(KeyError):
        return d["a"]
    return 0
def cleaned():
    try:
        try:
            return 1
        finally:
            c()
    finally:
        c()
    dead()
def read(path):
    with open(path) as file:
        return file.read()
    dead()
"""

DECISIONS_SOURCE = """\
def f(a):
    if a:
        return 1
    for b in a:
        if b:
            g()
        h()
    return 2
def endless(a):
    while True:
        if a:
            g()
"""

SHARED_GLOBAL_SOURCE = "s = 0\n" + "def f():\n    global s\n    s = s + 1\n" * 300


class RandomProgram:
    """A random function whose instrumented calls record and return their line number."""

    def __init__(self, seed, exceptions):
        self.random = Random(seed)
        self.exceptions = exceptions
        self.lines = ["def f(a, b):"]
        self._block(1, in_loop=False)
        self.text = "\n".join(self.lines)

    def _add(self, depth, template):
        read_var = self.random.choice("ab")
        write_var = self.random.choice("ab")
        call_args = f"({len(self.lines) + 1}, {read_var})"
        self.lines.append(
            "    " * depth + template.format(call=call_args, name=write_var)
        )

    def _clause(self, depth, template, in_loop, probability=1.0):
        if self.random.random() < probability:
            self._add(depth, template)
            self._block(depth + 1, in_loop)

    def _block(self, depth, in_loop):
        compound = ["if", "while", "for", "with", *["try"] * 2 * self.exceptions] * (
            depth < 4
        )
        for _ in range(self.random.randint(1, 2) + (depth == 1)):
            kind = self.random.choice(["assign"] * depth + compound)
            if kind == "assign":
                self._add(depth, "{name} = value{call}")
            elif kind == "with":
                suppress_item = ", suppress(KeyError)" * (
                    self.exceptions and len(self.lines) % 2
                )
                header = "with nullcontext(value{call}) as {name}" + suppress_item + ":"
                self._clause(depth, header, in_loop)
            elif kind == "try":
                self._clause(depth, "try:", in_loop)
                if has_handler := self.random.random() < 0.7:
                    self._clause(depth, "except KeyError:", in_loop)
                    self._clause(depth, "else:", in_loop, 0.3)
                self._clause(depth, "finally:", in_loop, 0.5 if has_handler else 1)
            else:
                header = (
                    "for {name} in items{call}:"
                    if kind == "for"
                    else kind + " coin{call}:"
                )
                self._clause(depth, header, in_loop or kind != "if")
                self._clause(depth, "else:", in_loop, 0.4)
        jumps = ["return value{call}", *["break", "continue"] * in_loop]
        if depth > 1 and self.random.random() < 0.25:
            self._add(
                depth, self.random.choice(jumps + ["raise KeyError"] * self.exceptions)
            )

    def observe(self):
        """Return the line transitions and def-use line pairs observed at runtime.

        The function is rerun until every branch has been taken for every combination of
        variable values that can reach it.
        """
        transitions = set()
        def_uses = set()
        visited_states = set()
        pending_prefixes = [[]]

        def choose_branch(line, options):
            frame = inspect.currentframe()
            while frame.f_code.co_name != "f":
                frame = frame.f_back
            if len(choices) == len(prefix):
                state = (line, options, frame.f_lasti, *frame.f_locals.values())
                if state not in visited_states:
                    visited_states.add(state)
                    pending_prefixes.extend([*prefix, option] for option in options)
            choices.append(
                prefix[len(choices)] if len(choices) < len(prefix) else options[0]
            )
            return choices[-1]

        def trace_value(line, definition_line=None):
            trace.append(line)
            if definition_line:
                def_uses.add((definition_line, line))
            if self.exceptions and (
                error := choose_branch(line, (None, KeyError, IndexError))
            ):
                raise error
            return line

        def trace_condition(line, definition_line=None):
            return choose_branch(trace_value(line, definition_line), (False, True))

        def trace_loop(line, definition_line):
            def_uses.add((definition_line, line))
            while trace_condition(line):
                yield line

        namespace = {
            "value": trace_value,
            "coin": trace_condition,
            "items": trace_loop,
            "nullcontext": nullcontext,
        }
        namespace["suppress"] = suppress
        exec(self.text, namespace)
        while pending_prefixes:
            prefix, choices, trace = pending_prefixes.pop(), [], [1]
            with suppress(LookupError):
                namespace["f"](1, 1)
            # A call that raises has no exit edge if nothing in the function handles the exception.
            unhandled = choices and choices[-1] in (KeyError, IndexError)
            transitions.update(pairwise(trace if unhandled else [*trace, sys.maxsize]))
        return transitions, def_uses

    def reporting_steps(self, edges):
        """Return pairs of reachable traced lines connected directly or via untraced nodes only."""

        def get_node_key(edge, side):
            line = (
                sys.maxsize if edge[f"{side}_type"] == "Exit" else edge[f"{side}_line"]
            )
            is_traced = line == sys.maxsize or (line and "(" in self.lines[line - 1])
            return line if is_traced else edge[f"{side}_id"]

        successors = defaultdict(list)
        for edge in edges:
            successors[get_node_key(edge, "source")].append(
                get_node_key(edge, "target")
            )
        untraced = {
            source: targets
            for source, targets in successors.items()
            if type(source) is str
        }
        return {
            (line, target)
            for line in shortest_distances(1, successors)
            if type(line) is int
            for successor in successors[line]
            for target in shortest_distances(successor, untraced)
            if type(target) is int
        }


PROGRAMS = {
    f"{seed}.py": RandomProgram(seed, exceptions=seed % 2) for seed in range(80)
}


@pytest.fixture(scope="module")
def analysed(spark, tmp_path_factory):
    sources = {path: program.text for path, program in PROGRAMS.items()}
    sources |= {
        "jumps.py": JUMPS_SOURCE,
        "scopes.py": SCOPES_SOURCE,
        "unused.py": UNUSED_BINDINGS_SOURCE,
        "subtle.py": SCOPE_EDGE_CASES_SOURCE,
    }
    sources |= {
        "needed.py": IMPLICIT_USES_SOURCE,
        "dead.py": DEAD_CODE_SOURCE,
        "decisions.py": DECISIONS_SOURCE,
    }
    data_dir = write_checkout(tmp_path_factory.mktemp("programs"), sources)
    jobs = (
        branching_flow_edges,
        reaching_definitions,
        unreachable_statements,
        unread_bindings,
    )
    results = {job: defaultdict(list) for job in (*jobs, control_dependence_edges)}
    for job, rows_by_file in results.items():
        df = job(spark, data_dir)
        for row in collect(explode_links(df) if job is reaching_definitions else df):
            rows_by_file[row["file_path"]].append(row)
    return results


def test_flow_analyses_are_sound_and_exact_without_exceptions(analysed):
    for path, program in PROGRAMS.items():
        transitions, def_uses = program.observe()
        edges = program.reporting_steps(analysed[branching_flow_edges][path])
        rows = analysed[reaching_definitions][path]
        links = {(row["definition_line"], row["use_line"]) for row in rows}
        assert transitions <= edges and def_uses <= links, program.text
        if not program.exceptions:
            assert (transitions, def_uses) == (edges, links), program.text


def test_dead_code_and_dead_stores_agree_with_execution_traces(analysed):
    for path, program in PROGRAMS.items():
        transitions, def_uses = program.observe()
        numbered_lines = list(enumerate(program.lines, 1))[1:]
        traced_lines = {line for line, text in numbered_lines if "(" in text}
        binding_lines = {
            line for line, text in numbered_lines if re.search(" = | as |for ", text)
        }
        never_run = traced_lines - {
            line for transition in transitions for line in transition
        }
        never_read = binding_lines - {line for line, _ in def_uses}
        dead_code = {
            row["line"] for row in analysed[unreachable_statements][path]
        } & traced_lines
        dead_stores = {
            row["line"] for row in analysed[unread_bindings][path]
        } & binding_lines
        assert dead_code <= never_run and dead_stores <= never_read, program.text
        if not program.exceptions:
            assert (dead_code, dead_stores) == (never_run, never_read), program.text


def test_unread_bindings_exclude_externally_visible_names(analysed):
    actual = {
        (row["name"], row["type"]) for row in analysed[unread_bindings]["unused.py"]
    }
    assert actual == {("os", "alias"), ("spare", "arg"), ("lost", "Name")}


def test_jump_statements_produce_expected_edge_kinds(analysed):
    edges = {
        f"{e['source_line'] or e['source_type']} {e['kind']} {e['target_line'] or e['target_type']}"
        for e in analysed[branching_flow_edges]["jumps.py"]
    }
    expected = """
        1 entry 2; 2 true 3; 2 false 10; 3 true 4; 3 false 5; 4 continue 2; 5 next 6; 6 break 8;
        8 next FinallyEnd; FinallyEnd break 11; 10 return Exit; 11 true 12;
        12 next 13; 13 true 14; 13 false 15; 14 raise Exit; 15 true 16; 16 next 11; 17 next Exit
    """
    assert edges == {edge.strip() for edge in expected.split(";")}


def test_reaching_definitions_follow_scoping_rules(analysed):
    links = sorted(
        (row["use_line"], row["name"], row["definition_line"], row["via"])
        for row in analysed[reaching_definitions]["scopes.py"]
    )
    expected = """
        4 x 3 flow; 6 p 4 flow; 8 x 2 scope; 8 x 3 scope; 11 q 4 scope; 13 y 8 flow; 13 y 11 scope;
        16 x 15 flow; 16 x 16 scope; 18 os 1 scope; 18 x 2 scope; 18 x 3 scope; 19 counter 6 scope;
        19 j 1 flow; 20 a 20 flow; 20 m 19 flow; 20 m 19 flow; 21 b 20 flow; 21 b 20 flow;
        22 x 22 scope; 23 f 22 flow; 24 first 24 flow; 25 more 24 flow; 25 rest 24 flow;
        26 x 3 flow; 29 n 26 flow
    """
    assert [" ".join(map(str, link)) for link in links] == [
        e.strip() for e in expected.split(";")
    ]


def test_class_bodies_type_parameters_suppressed_exceptions_and_handler_names(analysed):
    links = {
        f"{row['use_line']} {row['name']} {row['definition_line']}"
        for row in analysed[reaching_definitions]["subtle.py"]
    }
    expected = """
        3 os 1; 6 x 4; 7 x 4; 7 y 6; 10 T 10; 10 T 9; 11 T 10; 16 x 13; 16 x 15; 21 e 20;
        25 os 1; 27 os 26
    """
    assert links == {link.strip() for link in expected.split(";")}
    unread = {
        (row["line"], row["name"]) for row in analysed[unread_bindings]["subtle.py"]
    }
    assert unread == {(10, "a"), (10, "b"), (23, "os"), (24, "C")}


def test_implicitly_used_imports_are_not_reported(analysed):
    assert [row["name"] for row in analysed[unread_bindings]["needed.py"]] == ["spare"]


def test_unreachable_statements_account_for_finally_and_suppressed_exceptions(analysed):
    assert sorted(
        row["line"] for row in analysed[unreachable_statements]["dead.py"]
    ) == [13, 17]


def test_shared_global_yields_one_row_per_access_and_explodes_to_all_links(
    spark, tmp_path
):
    links_df = reaching_definitions(
        spark, write_checkout(tmp_path, {"shared.py": SHARED_GLOBAL_SOURCE})
    )
    links_df = spark.createDataFrame(links_df.toArrow())
    assert (
        links_df.count() == 301 + 300
        and explode_links(links_df).distinct().count() == 301 * 300
    )


def test_control_dependence_of_branches_loops_and_early_returns(analysed):
    edges = analysed[branching_flow_edges]["decisions.py"]
    line_by_id = {edge["source_id"]: edge["source_line"] for edge in edges}
    rows = analysed[control_dependence_edges]["decisions.py"]
    actual = sorted(
        (line_by_id[row["source_id"]], line_by_id[row["target_id"]]) for row in rows
    )
    assert actual == [(2, 3), (2, 4), (2, 8), (4, 4), (4, 5), (4, 7), (5, 6), (11, 12)]


def test_control_dependence_matches_post_dominator_definition(analysed):
    for path in PROGRAMS:
        edges, successors = analysed[branching_flow_edges][path], defaultdict(set)
        for edge in edges:
            if edge["kind"] != "entry" and (
                not edge["raised"] or edge["source_type"] == "Raise"
            ):
                successors[edge["source_id"]].add(edge["target_id"])
        (exit_id,) = {
            edge["target_id"] for edge in edges if edge["target_type"] == "Exit"
        }
        # A finally block entered only through exceptions can only continue to the exit node.
        for node in set().union(*successors.values()) - {exit_id, *successors}:
            successors[node] = {exit_id}
        post_dominance = {
            (node, start)
            for node in successors
            for start in successors
            if exit_id not in shortest_distances(start, successors | {node: ()})
        }
        expected = [
            {
                "file_path": path,
                "scope_id": edges[0]["function_id"],
                "source_id": x,
                "target_id": y,
            }
            for x, targets in successors.items()
            for y in successors
            if len(targets) > 1 and any((y, z) in post_dominance for z in targets)
            if x == y or (y, x) not in post_dominance
        ]
        assert_same_rows(analysed[control_dependence_edges][path], expected)


@parametrize_jobs(control_dependence_edges)
def test_control_dependence_includes_service_files(result):
    assert len({(row["source_id"], row["target_id"]) for row in result.rows}) == len(
        result.rows
    )
    files = read_rows(result.data_dir, "service_files")
    service_paths = {file["path"].replace("\\", "/") for file in files}
    assert not service_paths or service_paths & {
        row["file_path"] for row in result.rows
    }


@parametrize_jobs(branching_flow_edges)
def test_every_function_has_an_intraprocedural_flow_graph(result):
    nodes = {
        node.id: node
        for file in load_checkout(result.data_dir).source
        for node in file.nodes
    }
    function_ids = sorted(
        id for id, node in nodes.items() if node.type.endswith("FunctionDef")
    )
    assert (
        sorted(row["source_id"] for row in result.rows if row["kind"] == "entry")
        == function_ids
    )
    assert len({row["id"] for row in result.rows}) == len(result.rows)
    sources = {(row["function_id"], row["source_id"]) for row in result.rows}
    for row in result.rows:
        assert (
            row["target_type"] == "Exit"
            or (row["function_id"], row["target_id"]) in sources
        )
        if row["target_type"] not in ("Exit", "FinallyEnd"):
            assert nodes[row["function_id"]] in nodes[row["target_id"]].ancestors


@parametrize_jobs(reaching_definitions)
def test_definitions_and_uses_reference_nodes_in_the_same_file(result):
    nodes = {
        node.id: node
        for file in load_checkout(result.data_dir).source
        for node in file.nodes
    }
    links = {
        (row["variable_id"], row["definition_id"], row["use_id"]) for row in result.rows
    }
    assert len(links) == len(result.rows)
    for row in result.rows:
        endpoints = [
            nodes[row[column]] for column in ("definition_id", "use_id") if row[column]
        ]
        assert len(endpoints) == (2 if row["via"] == "flow" else 1)
        assert {node.file.path for node in endpoints} == {row["file_path"]}
        assert not row["use_id"] or (endpoints[-1].type, endpoints[-1].name) == (
            "Name",
            row["name"],
        )

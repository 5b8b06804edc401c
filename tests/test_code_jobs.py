"""Test the symbol, complexity, clone and import jobs against a brute-force reference."""

import ast
from collections import Counter, defaultdict

import pytest

from codelattice.plans.code import definitions, imports
from tests.support.brute_force import FUNCTIONS, load_checkout
from tests.support.tables import (
    assert_same_rows,
    at,
    collect,
    parametrize_jobs,
    write_tables,
)

DEFINITIONS = (ast.ClassDef, *FUNCTIONS)
BRANCHES = {"If", "IfExp", "For", "AsyncFor", "While", "ExceptHandler", "match_case"}


def find_source_nodes(result, types):
    return [
        node
        for file in load_checkout(result.data_dir).source
        for node in file.find(types)
    ]


def node_identity(node):
    return {"id": node.id, "file_path": node.file.path, "name": node.name}


@parametrize_jobs(definitions.symbol_index)
def test_symbol_index(result):
    expected = []
    for node in find_source_nodes(result, DEFINITIONS):
        parent = node.nearest(DEFINITIONS)
        kind = "method" if parent and parent.is_a(ast.ClassDef) else "function"
        names = [
            scope.name for scope in [node, *node.ancestors] if scope.is_a(DEFINITIONS)
        ]
        match node.syntax.body[0]:
            case ast.Expr(value=ast.Constant(value=str())):
                has_docstring = True
            case _:
                has_docstring = False
        expected.append(
            node_identity(node)
            | {
                "kind": "class" if node.is_a(ast.ClassDef) else kind,
                "qualified_name": ".".join(reversed(names)),
                "parent_id": parent and parent.id,
                "start_line": node.syntax.lineno,
                "end_line": node.syntax.end_lineno,
                "has_docstring": has_docstring,
            }
        )
    assert_same_rows(result.rows, expected)


def symbols(file):
    """Return a file's definitions keyed by (qualified name, occurrence number)."""
    occurrences, nodes_by_key = Counter(), {}
    for node in file.find(DEFINITIONS):
        names = [
            scope.name for scope in [node, *node.ancestors] if scope.is_a(DEFINITIONS)
        ]
        occurrences[name := ".".join(reversed(names))] += 1
        nodes_by_key[name, occurrences[name]] = node
    return nodes_by_key


@parametrize_jobs(definitions.symbol_changes)
def test_symbol_changes(result):
    def classify_change(old, new):
        if not old or not new:
            return "removed" if old else "added"
        if ast.dump(old.syntax) != ast.dump(new.syntax):
            return "modified"
        return "unchanged" if old.id == new.id else "moved"

    expected = []
    for change_type, *versions in load_checkout(result.data_dir).changes:
        has_parse_error = any(
            file.content is not None and file.error_type for file in versions
        )
        if change_type not in ("absent", "unchanged") and not has_parse_error:
            before, after = map(symbols, versions)
            for key in before | after:
                old, new = before.get(key), after.get(key)
                row = (
                    versions[0].path,
                    *key,
                    classify_change(old, new),
                    old and old.id,
                    new and new.id,
                )
                expected.append(row)
    assert Counter(tuple(row.values()) for row in result.rows) == Counter(expected)


def write_edited_checkout(data_dir, before, edits):
    return write_tables(
        data_dir,
        repo_files=[
            {"path": path, "content": text.encode()} for path, text in before.items()
        ],
        file_edits=[
            {
                "edit_id": n,
                "file_path": path,
                "content": text and text.encode(),
                "edited_at": at(),
            }
            for n, (path, text) in enumerate(edits.items())
        ],
    )


def test_symbol_changes_distinguishes_reformatting_from_constant_type_changes(
    spark, tmp_path
):
    old = "def a(): 1\ndef b(): u'x', 0x10\nclass C:\n def m(s): 1\ndef a(): 2\n"
    new = "def a(): 1\n\ndef b():  # moved\n  ('x', 16)\nclass C:\n def m(s): True\ndef d(): 1\n"
    data_dir = write_edited_checkout(tmp_path, {"x.py": old}, {"x.py": new})
    rows = definitions.symbol_changes(spark, data_dir).collect()
    assert sorted(row[1:4] for row in rows) == [
        ("C", 1, "modified"),
        ("C.m", 1, "modified"),
        ("a", 1, "unchanged"),
        ("a", 2, "removed"),
        ("b", 1, "moved"),
        ("d", 1, "added"),
    ]


def test_broken_imports_reports_each_failure_reason(spark, tmp_path):
    source = """if a:
    from .lib import kept, lost as alias, hidden, never
    from p import gone, stays, moved
    from p.broken import x
    from p.starred import x
    from ..p.lib import lost
"""
    before = {
        "p/user.py": source,
        "p/lib.py": "kept = lost = hidden = 1",
        "p/__init__.py": "",
    }
    before |= dict.fromkeys((f"p/{name}.py" for name in ("gone", "stays", "moved")), "")
    before |= {"p/broken.py": "x = 1", "p/starred.py": "x = 1"}
    edits = {
        "p/lib.py": "import kept.sub\ndef f(): hidden = 1\n[lost for lost in ()]",
        "p/__init__.py": "class moved: pass",
        "p/broken.py": "x = (",
        "p/starred.py": "from other import *",
        "p/gone.py": None,
        "p/moved.py": None,
    }
    rows = collect(
        imports.broken_imports(spark, write_edited_checkout(tmp_path, before, edits))
    )
    assert sorted(tuple(row.values()) for row in rows) == [
        ("p/user.py", ".lib", "hidden", "p/lib.py", "name_removed"),
        ("p/user.py", ".lib", "lost", "p/lib.py", "name_removed"),
        ("p/user.py", "p", "gone", "p/gone.py", "deleted"),
        ("p/user.py", "p.broken", "x", "p/broken.py", "unparsable"),
    ]


@parametrize_jobs(imports.broken_imports)
def test_broken_imports(result):
    scopes = (
        *DEFINITIONS,
        ast.Lambda,
        ast.ListComp,
        ast.SetComp,
        ast.DictComp,
        ast.GeneratorExp,
    )

    def get_bound_name(node):
        if node.is_a(ast.alias):
            return node.syntax.asname or node.name.split(".")[0]
        is_assigned = node.is_a(ast.Name) and node.children[0].is_a(ast.Store)
        return node.name if is_assigned or node.is_a(DEFINITIONS) else None

    def resolve_provider(files, importer, parts, name):
        def find_module(stem):
            return files.get(f"{stem}/__init__.py") or files.get(f"{stem}.py")

        if file := find_module("/".join([*parts, name])):
            return None if file.error_type else file.path
        if (file := find_module("/".join(parts))) and file.path != importer:
            if {name, "*"} & {
                get_bound_name(node) for node in file.nodes if not node.nearest(scopes)
            }:
                return file.path
        return None

    checkout = load_checkout(result.data_dir)
    expected = set()
    before = {file.path: file for file in checkout.python}
    after = before | {
        new.path: new.content is not None and new for _, _, new in checkout.changes
    }
    for alias in (
        alias for file in filter(None, after.values()) for alias in file.find(ast.alias)
    ):
        statement, importer = alias.ancestors[0].syntax, alias.file.path
        if not isinstance(statement, ast.ImportFrom) or alias.name == "*":
            continue
        package = importer.split("/")[: -statement.level] if statement.level else []
        import_ref = (
            importer,
            package + (statement.module or "").replace(".", " ").split(),
            alias.name,
        )
        provider = (package or not statement.level) and resolve_provider(
            before, *import_ref
        )
        if provider and not resolve_provider(after, *import_ref):
            current = after[provider]
            reason = (
                "deleted"
                if not current
                else "unparsable" if current.error_type else "name_removed"
            )
            module = "." * statement.level + (statement.module or "")
            expected.add((importer, module, alias.name, provider, reason))
    assert sorted(tuple(row.values()) for row in result.rows) == sorted(expected)


@parametrize_jobs(definitions.function_complexity)
def test_function_complexity(result):
    expected = []
    for function in find_source_nodes(result, FUNCTIONS):
        own_nodes = [
            node for node in function.subtree if node.nearest(FUNCTIONS) is function
        ]
        branches = sum(
            node.type in BRANCHES | {"comprehension", "BoolOp"} for node in own_nodes
        )
        expected.append(
            node_identity(function)
            | {
                "num_lines": function.syntax.end_lineno - function.syntax.lineno + 1,
                "own_nodes": len(own_nodes),
                "calls": sum(node.is_a(ast.Call) for node in own_nodes),
                "complexity": 1 + branches,
                "max_depth": max(
                    node.ancestors.index(function) + 1 for node in own_nodes
                ),
            }
        )
    assert_same_rows(result.rows, expected)


@parametrize_jobs(definitions.function_clones)
def test_function_clones(result):
    def fingerprint(node):
        return type(node), tuple(map(fingerprint, ast.iter_child_nodes(node)))

    groups = defaultdict(list)
    for function in find_source_nodes(result, FUNCTIONS):
        body = function.syntax.body
        size = sum(1 for statement in body for _ in ast.walk(statement))
        groups[size, tuple(map(fingerprint, body))].append(function)
    expected = [
        node_identity(function)
        | {
            "body_nodes": size,
            "group_id": min(f.id for f in group),
            "group_size": len(group),
        }
        for (size, _), group in groups.items()
        if size >= 20 and len(group) > 1
        for function in group
    ]
    assert_same_rows(result.rows, expected)


@parametrize_jobs(imports.import_graph)
def test_import_graph(result):
    expected = [
        {"importer": importer, "imported": imported, "mentions": mentions}
        for (importer, imported), mentions in load_checkout(
            result.data_dir
        ).imports.items()
    ]
    assert_same_rows(result.rows, expected)


@parametrize_jobs(imports.import_cycles)
def test_import_cycles(result):
    dependencies = load_checkout(result.data_dir).dependencies
    expected = []
    for path, distances in dependencies.items():
        component = [other for other in distances if path in dependencies[other]]
        if len(component) > 1:
            expected.append(
                {
                    "file_path": path,
                    "cycle_id": min(component),
                    "cycle_size": len(component),
                    "imports_inside": sum(distances[other] == 1 for other in component),
                }
            )
    assert_same_rows(result.rows, expected)


@parametrize_jobs(imports.change_impact)
def test_change_impact(result):
    checkout = load_checkout(result.data_dir)
    changed = {
        new.path
        for change, _, new in checkout.changes
        if change in ("modified", "deleted")
    }
    expected = []
    for path, distances in checkout.dependencies.items():
        if causes := [
            (hops, other) for other, hops in distances.items() if other in changed
        ]:
            hops, cause = min(causes)
            category = checkout[path].category
            expected.append(
                {"file_path": path, "category": category, "hops": hops, "cause": cause}
            )
    assert_same_rows(result.rows, expected)


@parametrize_jobs(imports.module_rank)
def test_module_rank(result):
    checkout = load_checkout(result.data_dir)
    paths = [file.path for file in checkout.python]
    out_degrees = Counter(importer for importer, _ in checkout.imports)
    scores = {path: 1 / len(paths) for path in paths}
    for _ in range(20):
        dangling_mass = sum(scores[path] for path in paths if not out_degrees[path])
        contributions = {path: dangling_mass / len(paths) for path in paths}
        for importer, imported in checkout.imports:
            contributions[imported] += scores[importer] / out_degrees[importer]
        scores = {
            path: 0.15 / len(paths) + 0.85 * contributions[path] for path in paths
        }

    in_degrees = Counter(imported for _, imported in checkout.imports)
    assert len(result.rows) == len(paths)
    actual_scores = {row["file_path"]: row["score"] for row in result.rows}
    assert actual_scores == pytest.approx(scores, rel=1e-9)
    assert all(row["importers"] == in_degrees[row["file_path"]] for row in result.rows)

"""Brute-force reference implementation of a checkout's files, nodes, edges and imports."""

import ast
import hashlib
import io
import uuid
import warnings
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise, takewhile

from tests.support.tables import read_rows

FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)


def stable_id(name):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, name))


def digest(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@dataclass(eq=False)
class Node:
    file: "File"
    syntax: ast.AST
    ancestors: list["Node"]

    @cached_property
    def children(self):
        ancestors = [self, *self.ancestors]
        return [
            Node(self.file, child, ancestors)
            for child in ast.iter_child_nodes(self.syntax)
        ]

    @cached_property
    def subtree(self):
        return [self, *(node for child in self.children for node in child.subtree)]

    @property
    def type(self):
        return type(self.syntax).__name__

    @property
    def name(self):
        match self.syntax:
            case ast.TypeAlias(name=ast.Name(id=name)) | ast.arg(arg=name):
                return name
            case ast.AST(name=name) | ast.AST(id=name) | ast.AST(attr=name):
                return name
        return None

    @property
    def span(self):
        return [getattr(self.syntax, name) for name in self.syntax._attributes] or [
            None
        ] * 4

    @cached_property
    def label(self):
        prefix = f"{self.type}[{self.name}]" if self.name else self.type
        return prefix + "@{}:{}-{}:{}".format(
            *(position or 0 for position in self.span)
        )

    @cached_property
    def ast_path(self):
        if not self.ancestors:
            return self.label
        parent = self.ancestors[0]
        index = [
            sibling for sibling in parent.children if sibling.label == self.label
        ].index(self)
        return f"{parent.ast_path}/{self.label}" + (f"#{index}" if index else "")

    @cached_property
    def id(self):
        return stable_id(f"{self.file.path}:{self.ast_path}")

    @property
    def code(self):
        first_line, start, last_line, end = self.span
        if first_line is None:
            return ""
        lines = self.file.lines[first_line - 1 : last_line]
        return (
            "\n".join(lines)
            if last_line > first_line
            else lines[0].encode()[start:end].decode()
        )

    def is_a(self, node_types):
        return isinstance(self.syntax, node_types)

    def nearest(self, node_types):
        return next((node for node in self.ancestors if node.is_a(node_types)), None)

    @cached_property
    def assigned_names(self):
        def is_own_target(target):
            enclosing = takewhile(lambda node: node is not self, target.ancestors)
            return all(node.is_a((ast.Tuple, ast.List)) for node in enclosing)

        targets = [node.ancestors[0] for node in self.subtree if node.is_a(ast.Store)]
        return {
            node.name for node in targets if node.is_a(ast.Name) and is_own_target(node)
        }


@dataclass
class Edge:
    type: str
    source: Node
    target: Node

    @cached_property
    def id(self):
        return stable_id(
            f"{self.source.file.path}:{self.source.id}->{self.target.id}:{self.type}"
        )

    @property
    def callee(self):
        return (self.target.children[0].name or "") if self.type == "CALL" else None


@dataclass(eq=False)
class File:
    path: str
    content: bytes | None

    @cached_property
    def text(self):
        if self.content is None:
            return None
        return io.StringIO(self.content.decode(errors="ignore"), newline=None).read()

    @cached_property
    def lines(self):
        return self.text.split("\n")

    @property
    def size(self):
        return -1 if self.content is None else len(self.content)

    @property
    def lf_lines(self):
        return -1 if self.content is None else len(io.StringIO(self.text).readlines())

    @property
    def sha256(self):
        return None if self.content is None else digest(self.text)

    @cached_property
    def flags(self):
        *folders, name = self.path.split("/")
        header = "\n".join((self.text or "").split("\n")[:10]).lower()
        markers = ("auto-generated", "autogenerated", "do not edit", "do not modify")
        return {
            "generated_path": any(
                folder in ("build", "dist") or folder.endswith(".egg-info")
                for folder in folders
            ),
            "generated_header": any(marker in header for marker in markers),
            "setup_name": name.lower() in ("setup.py", "conftest.py", "__init__.py"),
            "test_folder": any(
                folder.lower() in ("test", "tests") for folder in folders
            ),
            "test_prefix": name.lower().startswith("test_"),
        }

    @property
    def category(self):
        categories = ("auto-generated", "auto-generated", "setup", "test", "test")
        return next(
            (c for c, flag in zip(categories, self.flags.values()) if flag), "source"
        )

    @cached_property
    def _parsed(self):
        if self.content is None:
            return FileNotFoundError()
        try:
            with warnings.catch_warnings(action="ignore"):
                return ast.parse(self.text)
        except SyntaxError as error:
            return error

    @property
    def error_type(self):
        return (
            type(self._parsed).__name__ if isinstance(self._parsed, Exception) else None
        )

    @cached_property
    def nodes(self):
        return [] if self.error_type else Node(self, self._parsed, []).subtree

    def find(self, node_types):
        return [node for node in self.nodes if node.is_a(node_types)]

    @cached_property
    def edges(self):
        preorder = {node: index for index, node in enumerate(self.nodes)}
        assignments = self.find((ast.Assign, ast.AnnAssign))[::-1]

        def find_definition(read):
            preceding = (
                node for node in assignments if preorder[node] < preorder[read]
            )
            return next(
                (node for node in preceding if read.name in node.assigned_names), None
            )

        reads = [
            node for node in self.find(ast.Name) if node.children[0].is_a(ast.Load)
        ]
        candidates = [
            *(
                Edge("AST", node, child)
                for node in self.nodes
                for child in node.children
            ),
            *(Edge("CFG", *pair) for pair in pairwise(self.find((ast.stmt, ast.expr)))),
            *(Edge("DFG", find_definition(read), read) for read in reads),
            *(
                Edge("CALL", call.nearest(FUNCTIONS), call)
                for call in self.find(ast.Call)
            ),
        ]
        return [edge for edge in candidates if edge.source]

    @property
    def outcome(self):
        return {
            "status": "FAILED" if self.error_type else "SUCCESS",
            "error_type": self.error_type,
            "sha256": None if self.error_type else self.sha256,
            "nodes": len(self.nodes),
            "edges": len(self.edges),
        }


class Checkout:
    def __init__(self, data_dir):
        rows = read_rows(data_dir, "repo_files")
        files = [File(row["path"].replace("\\", "/"), row["content"]) for row in rows]
        self.data_dir = data_dir
        self.by_path = {file.path: file for file in files}
        self.python = [file for file in files if file.path.endswith(".py")]
        self.source = [file for file in self.python if file.category == "source"]
        self.parsed = [file for file in self.source if not file.error_type]

    def __getitem__(self, path):
        return self.by_path.get(path) or File(path, None)

    @cached_property
    def edits(self):
        """Deduplicated edits for each edited Python file, oldest first."""
        deduped = {
            row["edit_id"]: row for row in read_rows(self.data_dir, "file_edits")
        }
        history = {}
        for row in sorted(
            deduped.values(), key=lambda row: (row["edited_at"], row["edit_id"])
        ):
            if row["file_path"].endswith(".py"):
                history.setdefault(row["file_path"], []).append(row)
        return history

    @cached_property
    def changes(self):
        """A (change type, old version, new version) tuple for each edited file."""

        def classify_change(old, new):
            if old.content is None:
                return "absent" if new.content is None else "added"
            if new.content is None:
                return "deleted"
            return "unchanged" if old.text == new.text else "modified"

        edited = [File(path, rows[-1]["content"]) for path, rows in self.edits.items()]
        versions = [(self[new.path], new) for new in edited]
        return [(classify_change(old, new), old, new) for old, new in versions]

    def _module(self, parts):
        stem = "/".join(parts)
        return next(
            (p for p in (f"{stem}/__init__.py", f"{stem}.py") if p in self.by_path),
            None,
        )

    def _imported(self, alias):
        statement = alias.ancestors[0].syntax
        parts = alias.name.split(".")
        if isinstance(statement, ast.Import):
            return self._module(parts)
        package = (
            alias.file.path.split("/")[: -statement.level] if statement.level else []
        )
        if statement.level and not package:
            return None
        base = package + (statement.module.split(".") if statement.module else [])
        return (alias.name != "*" and self._module(base + parts)) or self._module(base)

    @cached_property
    def imports(self):
        aliases = (alias for file in self.python for alias in file.find(ast.alias))
        pairs = ((alias.file.path, self._imported(alias)) for alias in aliases)
        return Counter(pair for pair in pairs if pair[1] not in (None, pair[0]))

    @cached_property
    def dependencies(self):
        """Shortest import distance from each file to each of its transitive dependencies."""
        direct_imports = {file.path: [] for file in self.python}
        for importer, imported in self.imports:
            direct_imports[importer].append(imported)
        return {
            path: shortest_distances(path, direct_imports) for path in direct_imports
        }


def shortest_distances(start, successors):
    """Return the hop count from ``start`` to each reachable vertex, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for successor in successors.get(vertex, ()):
            if successor not in distances:
                distances[successor] = distances[vertex] + 1
                queue.append(successor)
    return distances


load_checkout = cache(Checkout)

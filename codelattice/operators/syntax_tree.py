"""Flatten the AST of a Python file into parallel lists in pre-order.

This is the part of parsing that Spark cannot express. It only describes nodes; ids, edges and
every analysis are derived from these lists with DataFrame operations.
"""

import ast
import decimal
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterable
from functools import cached_property
from operator import attrgetter

# Maps each node class to its fields in reverse order, with their slot names, like "If.body".
SLOTS = {
    cls: [(field, f"{cls.__name__}.{field}") for field in reversed(cls._fields)]
    for name, cls in vars(ast).items()
    if isinstance(cls, type) and issubclass(cls, ast.AST) and not name.startswith("_")
}

# The field that holds the identifier of each node class that has one.
_NAME_FIELDS = {
    cls: field
    for cls in SLOTS
    for field in cls._fields
    if field in ("name", "id", "attr")
} | {ast.arg: "arg"}

# The node classes that never occur inside an expression.
_BLOCK_CLASSES = {
    ast.Module,
    ast.ExceptHandler,
    ast.match_case,
    *ast.stmt.__subclasses__(),
}

_Entry = tuple[ast.AST, int | None, str | None]

_get_span = attrgetter("lineno", "col_offset", "end_lineno", "end_col_offset")

_DOCSTRING_CLASSES = (ast.Module, ast.ClassDef, ast.FunctionDef, ast.AsyncFunctionDef)

_COMPREHENSIONS = (ast.ListComp, ast.SetComp, ast.DictComp, ast.GeneratorExp)
# The slots whose subtrees belong to the node's own scope.
_SCOPED_SLOTS = {
    f"{cls.__name__}.body" for cls in (*_DOCSTRING_CLASSES, ast.Lambda)
} | {slot for cls in _COMPREHENSIONS for _, slot in SLOTS[cls]}
# Standard library context managers that never suppress an exception.
_NON_SUPPRESSING_MANAGERS = {
    "open",
    "closing",
    "nullcontext",
    "redirect_stdout",
    "redirect_stderr",
}


def _traverse_preorder(root: ast.AST, types_to_visit: Container[type]) -> list[_Entry]:
    """Return (node, parent position, slot) entries. Uses a stack to avoid the recursion limit."""
    entries, stack = [], [(root, None, None)]
    while stack:
        entry = stack.pop()
        node, position = entry[0], len(entries)
        entries.append(entry)
        for field, slot in SLOTS[type(node)]:
            value = getattr(node, field)
            if type(value) in types_to_visit:
                stack.append((value, position, slot))
            elif type(value) is list:
                stack += [
                    (item, position, slot)
                    for item in value[::-1]
                    if type(item) in types_to_visit
                ]
    return entries


def _prune_entries(
    entries: list[_Entry], selected_types: Container[type]
) -> list[_Entry]:
    """Keep the selected nodes, their ancestors, and earlier siblings whose paths may collide."""
    retained = []
    retained_child_types = defaultdict(set, {0: set()})
    for position in reversed(range(len(entries))):
        node, parent, _ = entries[position]
        cls = type(node)
        if (
            cls in selected_types
            or position in retained_child_types
            or cls in retained_child_types.get(parent, ())
        ):
            retained.append(position)
            retained_child_types[parent].add(cls)
    position_map = {old: new for new, old in enumerate(reversed(retained))}
    return [
        (entries[old][0], position_map.get(entries[old][1]), entries[old][2])
        for old in position_map
    ]


def _identifier(node: ast.AST) -> str | None:
    name = getattr(node, _NAME_FIELDS[type(node)])
    return name.id if type(name) is ast.Name else name


def _format_path_segment(node: ast.AST) -> str:
    cls = type(node)
    name = _identifier(node) if cls in _NAME_FIELDS else None
    span = "%d:%d-%d:%d" % _get_span(node) if cls._attributes else "0:0-0:0"
    return f"{cls.__name__}[{name}]@{span}" if name else f"{cls.__name__}@{span}"


def _format_constant(value: object) -> str:
    """Format a constant as ``print`` would, also handling huge integers and lone surrogates."""
    if type(value) is int:
        return str(decimal.Decimal(value))
    return str(value).encode("utf-8", "backslashreplace").decode()


def _always_entered(node: ast.AST) -> bool:
    """Check whether a node is a ``while True``, a bare ``except`` or an irrefutable ``case``."""
    match node:
        case ast.While(test=ast.Constant(value=value)):
            return bool(value)
        case ast.ExceptHandler(type=None):
            return True
        case ast.match_case(pattern=ast.MatchAs(pattern=None), guard=None):
            return True
    return False


def _called_name(node: ast.AST) -> str:
    is_named = type(node) is ast.Call and type(node.func) in _NAME_FIELDS
    return _identifier(node.func) if is_named else ""


def _may_swallow(node: ast.With | ast.AsyncWith) -> bool:
    return any(
        _called_name(item.context_expr) not in _NON_SUPPRESSING_MANAGERS
        for item in node.items
    )


def _tree_digest(root: ast.AST) -> str:
    """Compute a structural hash of an AST, ignoring source locations and literal formatting."""
    digest, stack = hashlib.sha256(), [root]
    while stack:
        value = stack.pop()
        if isinstance(value, ast.AST):
            text = ""
            stack += [
                getattr(value, field) for field in value._fields if field != "kind"
            ]
        elif type(value) is list:
            text = len(value)
            stack += value
        else:
            text = hex(value) if type(value) is int else ascii(value)
        digest.update(f"{type(value).__name__} {text}\n".encode())
    return digest.hexdigest()


def _find_names_in_strings(root: ast.Module) -> set[str]:
    """Return the names that a module lists in ``__all__`` or uses in quoted annotations."""
    subtrees = []
    for node in ast.walk(root):
        match node:
            case (
                ast.Assign(targets=[ast.Name("__all__"), *_])
                | ast.AugAssign(ast.Name("__all__"))
                | ast.AnnAssign(ast.Name("__all__"))
                | ast.Call(ast.Attribute(ast.Name("__all__")))
            ):
                subtrees.append(node)
            case ast.arg() | ast.AnnAssign() if node.annotation:
                subtrees.append(node.annotation)
            case ast.FunctionDef() | ast.AsyncFunctionDef() if node.returns:
                subtrees.append(node.returns)
    constants = (
        n for subtree in subtrees for n in ast.walk(subtree) if type(n) is ast.Constant
    )
    return set(
        re.findall(r"\w+", " ".join(c.value for c in constants if type(c.value) is str))
    )


def _attribute_property(name: str) -> cached_property:
    return cached_property(
        lambda tree: [getattr(node, name, None) for node in tree.nodes]
    )


def _property_for_types(
    node_types: Iterable[type], getter: Callable[[ast.AST], object]
) -> cached_property:
    """Build a cached property listing ``getter(node)`` for the given types and None for others."""
    node_types = frozenset(node_types)
    return cached_property(
        lambda tree: [
            getter(node) if type(node) in node_types else None for node in tree.nodes
        ]
    )


class FlatTree:
    """A columnar AST: one lazily computed list per node attribute, indexed by pre-order position."""

    def __init__(self, text: str, selected_types: frozenset[type] = frozenset()):
        """Parse source code. Given ``selected_types``, prune most nodes but those and their ancestors."""
        types_to_visit = (
            _BLOCK_CLASSES
            if selected_types and selected_types <= _BLOCK_CLASSES
            else SLOTS
        )
        entries = _traverse_preorder(ast.parse(text), types_to_visit)
        if selected_types:
            entries = _prune_entries(entries, selected_types)
        self.text = text
        self.nodes, self.parent_seq, self.slot = zip(*entries)
        self.seq = range(len(entries))

    start_line = _attribute_property("lineno")
    start_column = _attribute_property("col_offset")
    end_line = _attribute_property("end_lineno")
    end_column = _attribute_property("end_col_offset")
    module = _attribute_property("module")
    level = _attribute_property("level")

    name = _property_for_types(_NAME_FIELDS, _identifier)
    const_value = _property_for_types(
        [ast.Constant], lambda node: _format_constant(node.value)
    )
    context = _property_for_types([ast.Name], lambda node: type(node.ctx).__name__)
    callee = _property_for_types([ast.Call], _called_name)
    names = _property_for_types(
        [ast.Import, ast.ImportFrom, ast.Global, ast.Nonlocal],
        lambda node: [getattr(item, "name", item) for item in node.names],
    )
    bound_as = _property_for_types(
        [ast.alias, ast.MatchMapping],
        lambda node: node.asname if type(node) is ast.alias else node.rest,
    )
    has_docstring = _property_for_types(
        _DOCSTRING_CLASSES,
        lambda node: ast.get_docstring(node, clean=False) is not None,
    )
    always_entered = _property_for_types(
        [ast.While, ast.ExceptHandler, ast.match_case], _always_entered
    )
    may_swallow = _property_for_types([ast.With, ast.AsyncWith], _may_swallow)
    tree_digest = _property_for_types(
        [ast.ClassDef, ast.FunctionDef, ast.AsyncFunctionDef], _tree_digest
    )
    filled_fields = _property_for_types(
        ast.stmt.__subclasses__(),
        lambda node: [field for field in node._fields if getattr(node, field)],
    )

    @cached_property
    def type(self) -> list[str]:
        return [node.__class__.__name__ for node in self.nodes]

    @cached_property
    def line(self) -> list[int | None]:
        """Like ``start_line``, but a ``case`` has no source location and uses its pattern's."""
        line_nodes = (
            node.pattern if type(node) is ast.match_case else node
            for node in self.nodes
        )
        return [getattr(node, "lineno", None) for node in line_nodes]

    @cached_property
    def depth(self) -> list[int]:
        depths = [0]
        for parent in self.parent_seq[1:]:
            depths.append(depths[parent] + 1)
        return depths

    @cached_property
    def last_seq(self) -> list[int]:
        """The position of each node's last descendant, or its own position for a leaf."""
        last = list(self.seq)
        for position in reversed(self.seq[1:]):
            parent = self.parent_seq[position]
            last[parent] = max(last[parent], last[position])
        return last

    @cached_property
    def scopes(self) -> list[list[int]]:
        """The positions of each node's enclosing scopes, innermost first.

        A definition's type parameter scope is represented by the definition's negated position.
        """
        chains = [[]]
        for parent, slot in zip(self.parent_seq[1:], self.slot[1:]):
            parent_node = self.nodes[parent]
            grandparent = self.parent_seq[parent]
            chain = chains[parent]
            if slot in ("arguments.defaults", "arguments.kw_defaults") or (
                slot == "comprehension.iter"
                and parent_node is self.nodes[grandparent].generators[0]
            ):
                chain = chains[grandparent]
            is_generic = getattr(parent_node, "type_params", None)
            if is_generic and not slot.endswith((".decorator_list", ".name")):
                chain = [-parent, *chain]
            chains.append([parent, *chain] if slot in _SCOPED_SLOTS else chain)
        return chains

    @cached_property
    def needed_unread(self) -> list[bool | None]:
        """Whether an import is required even if no expression references it."""
        quoted_names = _find_names_in_strings(self.nodes[0])

        def is_required(alias: ast.alias, statement: ast.stmt) -> bool:
            is_future_import = getattr(statement, "module", None) == "__future__"
            bound_name = alias.asname or alias.name.partition(".")[0]
            return (
                is_future_import
                or alias.asname == alias.name
                or bound_name in quoted_names
            )

        return [
            (
                is_required(node, self.nodes[parent])
                if node.__class__ is ast.alias
                else None
            )
            for node, parent in zip(self.nodes, self.parent_seq)
        ]

    def _paths(self, positions: Iterable[int]) -> list[str | None]:
        """Build ``Type[name]@span`` paths from the root. Duplicates get ``#1``, ``#2`` and so on."""
        paths, ordinals = [None] * len(self.nodes), {}
        for position in positions:
            parent = self.parent_seq[position]
            segment = _format_path_segment(self.nodes[position])
            path = segment if parent is None else f"{paths[parent]}/{segment}"
            ordinal = ordinals[path] = ordinals.get(path, -1) + 1
            paths[position] = f"{path}#{ordinal}" if ordinal else path
        return paths

    @cached_property
    def ast_path(self) -> list[str]:
        return self._paths(self.seq)

    @cached_property
    def statement_path(self) -> list[str | None]:
        """The ``ast_path`` of statements only, which is much cheaper to compute."""
        return self._paths(
            seq for seq in self.seq if self.nodes[seq].__class__ in _BLOCK_CLASSES
        )

    @cached_property
    def code(self) -> list[str]:
        """Each node's source text: its exact byte range if on one line, otherwise its full lines."""
        lines = [b"", *self.text.encode().split(b"\n")]

        def extract_snippet(start_line, start_col, end_line, end_col):
            snippet = (
                lines[start_line][start_col:end_col]
                if start_line == end_line
                else b"\n".join(lines[start_line : end_line + 1])
            )
            return snippet.decode(errors="ignore")

        return [
            extract_snippet(*_get_span(node)) if node._attributes else ""
            for node in self.nodes
        ]

    def nearest(self, slots: frozenset[str], attribute: str) -> list:
        """Return an attribute of the nearest ancestor containing each node in one of ``slots``."""
        values = getattr(self, attribute)
        ancestor_values = [None]
        for parent, slot in zip(self.parent_seq[1:], self.slot[1:]):
            ancestor_values.append(
                values[parent] if slot in slots else ancestor_values[parent]
            )
        return ancestor_values

    def chain(self, slots: frozenset[str]) -> list[list[int]]:
        """Return the positions of all ancestors containing each node in ``slots``, innermost first."""
        chains = [[]]
        for parent, slot in zip(self.parent_seq[1:], self.slot[1:]):
            chains.append(
                [parent, *chains[parent]] if slot in slots else chains[parent]
            )
        return chains

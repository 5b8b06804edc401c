"""Parse source files into the node table: one row per AST node, in pre-order."""

import ast
import traceback
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from codelattice.operators.syntax_tree import SLOTS, FlatTree

STATEMENT_TYPES = tuple(cls.__name__ for cls in ast.stmt.__subclasses__())
EXPRESSION_TYPES = tuple(cls.__name__ for cls in ast.expr.__subclasses__())
NODE_TYPES = tuple(sorted({cls.__name__ for cls in SLOTS}))
POSITION = ("start_line", "start_column", "end_line", "end_column")
ERROR_COLUMNS = ("error_type", "error_message", "stack_trace")

_ATTRIBUTE_TYPES = {
    **dict.fromkeys(("seq", "parent_seq", "last_seq", "depth", "level"), IntegerType()),
    **dict.fromkeys(("line", *POSITION), IntegerType()),
    **dict.fromkeys(
        ("type", "slot", "ast_path", "code", "name", "const_value"), StringType()
    ),
    **dict.fromkeys(
        ("context", "callee", "module", "bound_as", "statement_path"), StringType()
    ),
    **dict.fromkeys(("has_docstring", "always_entered"), BooleanType()),
    **dict.fromkeys(("may_swallow", "needed_unread"), BooleanType()),
    **dict.fromkeys(("names", "filled_fields"), ArrayType(StringType())),
    **dict.fromkeys(("chain", "scopes"), ArrayType(IntegerType())),
    "tree_digest": StringType(),
}
_PARSE_ERRORS = (
    FileNotFoundError,
    SyntaxError,
    ValueError,
    RecursionError,
    MemoryError,
)
_BATCH_ROWS = 4096
_BUFFER_ROWS = 8 * _BATCH_ROWS

_ColumnBatch = dict[str, Sequence]


@dataclass(frozen=True)
class NodeColumn:
    """An attribute of a node or, given ``slots``, of an ancestor that contains it in such a slot."""

    attribute: str
    slots: frozenset[str] | None = None

    def values(self, tree: FlatTree) -> Sequence:
        if self.slots is None:
            return getattr(tree, self.attribute)
        if self.attribute == "chain":
            return tree.chain(self.slots)
        return tree.nearest(self.slots, self.attribute)


def nearest(selectors: Sequence[str], attribute: str = "seq") -> NodeColumn:
    """Select an attribute of the nearest ancestor matching a selector, or null if none matches.

    A selector is a node type, like ``"FunctionDef"``, or a field, like ``"FunctionDef.body"``.
    """
    slots = (slot for fields in SLOTS.values() for _, slot in fields)
    return NodeColumn(
        attribute,
        frozenset(
            s for s in slots if s in selectors or s.partition(".")[0] in selectors
        ),
    )


def enclosing_ancestors(selectors: Sequence[str]) -> NodeColumn:
    """Select the ``seq`` of every ancestor matching a selector, innermost first."""
    return nearest(selectors, "chain")


def has_type(types: Sequence[str]) -> Column:
    """Check whether a node's ``type`` is in ``types``."""
    return F.expr(f"type IN ({', '.join(map(repr, types))})")


def _build_error_row(error: Exception, path: str) -> _ColumnBatch:
    if isinstance(error, SyntaxError):
        # Set the path after parsing, or the parser would quote an executor-local file of that name.
        error.filename = path
    error_type = type(error).__name__
    details = (
        error_type,
        str(error) or error_type,
        "".join(traceback.format_exception(error)),
    )
    encoded = ([text.encode(errors="backslashreplace")] for text in details)
    return {"seq": [0], **dict(zip(ERROR_COLUMNS, encoded))}


@dataclass(frozen=True)
class _Parser:
    """Parses Arrow batches of files into Arrow batches of nodes, holding one AST at a time."""

    columns: dict[str, NodeColumn]
    keys: Sequence[str]
    per_file: Sequence[str]
    wanted: frozenset[type]
    failures: bool
    schema: pa.Schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed_columns = self.schema.names[len(self.keys) + len(self.per_file) :]
        for files in batches:
            file_indices, buffers = [], defaultdict(list)
            for index, (path, text) in enumerate(
                zip(files["file_path"], files["text"])
            ):
                parsed = self._parse(path.as_py(), text.as_py())
                nulls = [None] * len(parsed["seq"])
                file_indices += [index] * len(nulls)
                for name in parsed_columns:
                    buffers[name] += parsed.get(name, nulls)
                if len(file_indices) >= _BUFFER_ROWS or index == len(files) - 1:
                    yield from self._to_arrow(files, file_indices, buffers)
                    file_indices, buffers = [], defaultdict(list)

    def _parse(self, path: str, text: str | None) -> _ColumnBatch:
        try:
            if text is None:
                raise FileNotFoundError(f"cannot read {path}")
            with warnings.catch_warnings(action="ignore"):
                tree = FlatTree(text, self.wanted)
        except _PARSE_ERRORS as error:
            return _build_error_row(error, path) if self.failures else {"seq": []}
        return {name: column.values(tree) for name, column in self.columns.items()}

    def _to_arrow(
        self, files: pa.RecordBatch, file_indices: list[int], buffers: _ColumnBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the buffered nodes in batches. ``file_indices`` maps each to its ``files`` row."""
        for start in range(0, len(file_indices), _BATCH_ROWS):
            batch_slice = slice(start, start + _BATCH_ROWS)
            node_arrays = {
                name: pa.array(values[batch_slice], self.schema.field(name).type)
                for name, values in buffers.items()
            }
            indices = pa.array(file_indices[batch_slice], pa.int32())
            root_indices = pc.if_else(pc.equal(node_arrays["seq"], 0), indices, None)
            file_arrays = [files[name].take(indices) for name in self.keys]
            file_arrays += [files[name].take(root_indices) for name in self.per_file]
            yield pa.RecordBatch.from_arrays(
                [*file_arrays, *node_arrays.values()], schema=self.schema
            )


def parse_syntax_nodes(
    files: DataFrame,
    *attributes: str,
    keys: Sequence[str] = ("file_path",),
    per_file: Sequence[str] = (),
    types: Sequence[str] = (),
    failures: bool = False,
    **named_columns: NodeColumn,
) -> DataFrame:
    """Parse the ``text`` of each file into rows with ``seq`` (pre-order position) and ``type``.

    Spark cannot prune columns through a Python UDF, so callers list the ones they need.

    :param attributes: additional ``FlatTree`` attributes to return as columns.
    :param keys: columns of ``files`` that identify a tree. They are repeated on every node.
    :param per_file: columns of ``files`` to populate on each file's first row only.
    :param types: return only nodes of these types. ``seq`` then preserves their order, but does
        not count all the nodes in between.
    :param failures: if true, emit one row with ``seq`` 0, a null ``type`` and the ``ERROR_COLUMNS``
        for each file that has null text or fails to parse. Otherwise such files are skipped.
    :param named_columns: aliased columns, such as those from ``nearest`` and ``enclosing_ancestors``.
    """
    columns = {
        name: NodeColumn(name) for name in ("seq", "type", *attributes)
    } | named_columns
    input_df = files.select(*keys, *per_file, "text")
    schema = StructType()
    for name in (*keys, *per_file):
        schema.add(name, input_df.schema[name].dataType)
    for name, column in columns.items():
        schema.add(name, _ATTRIBUTE_TYPES[column.attribute])
    for name in ERROR_COLUMNS if failures else ():
        schema.add(name, StringType())
    selected_types = frozenset(getattr(ast, name) for name in types)
    parser = _Parser(
        columns, keys, per_file, selected_types, failures, to_arrow_schema(schema)
    )
    nodes = input_df.mapInArrow(parser, schema)
    return nodes.where(has_type(types) | F.isnull("type")) if types else nodes

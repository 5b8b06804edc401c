"""Shared constants, schemas and types for the graph and its messages."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

SCHEMA_VERSION = "1.0.0"

NODES = "cpg-nodes"
EDGES = "cpg-edges"
METADATA = "cpg-metadata"
ERRORS = "cpg-errors"
TOPICS = (NODES, EDGES, METADATA, ERRORS)

EDGE_TYPES = ("AST", "CFG", "DFG", "CALL")
FUNCTION_TYPES = ("FunctionDef", "AsyncFunctionDef")
ASSIGNMENT_TYPES = ("Assign", "AnnAssign")

_STAMP_FIELDS = {"schema_version": "string", "event_time": "timestamp"}

# The declared payload schema of each topic, as flat columns with their SQL types.
PAYLOAD_FIELDS = {
    NODES: {
        "id": "string",
        "type": "string",
        "label": "string",
        "file_path": "string",
        "ast_path": "string",
        "start_line": "int",
        "start_column": "int",
        "end_line": "int",
        "end_column": "int",
        "code": "string",
        "name": "string",
        "const_value": "string",
        **_STAMP_FIELDS,
    },
    EDGES: {
        "id": "string",
        "source_id": "string",
        "target_id": "string",
        "type": "string",
        "callee": "string",
        **_STAMP_FIELDS,
    },
    METADATA: {
        "id": "string",
        "file_path": "string",
        "size_bytes": "bigint",
        "sha256": "string",
        "num_lines": "int",
        "processed_at": "timestamp",
        "status": "string",
        **_STAMP_FIELDS,
    },
    ERRORS: {
        "id": "string",
        "file_path": "string",
        "error_message": "string",
        "error_type": "string",
        "stack_trace": "string",
        "occurred_at": "timestamp",
        **_STAMP_FIELDS,
    },
}

# Columns nested in the payload's "properties" object, mapped to their property keys.
PROPERTY_KEYS = {"name": "name", "const_value": "value", "callee": "callee"}

# Required payload fields: a message is a valid event only if all are present.
IDENTIFYING_FIELDS = {
    NODES: ("id",),
    EDGES: ("id", "source_id", "target_id"),
    METADATA: ("file_path",),
    ERRORS: ("file_path",),
}

# Columns that identify a log partition.
PARTITION_KEYS = ("topic", "partition_id")

# Sort key for messages within a topic; the highest value is the latest message.
LOG_ORDER = ("msg_offset", "partition_id")

# Sort key for edits to a file; the highest value is the latest edit.
EDIT_ORDER = ("edited_at", "edit_id")


@dataclass(frozen=True)
class Stamp:
    """The timestamp and schema version written to every record of a parser run."""

    time: datetime = field(default_factory=lambda: datetime.now(UTC))
    schema_version: str = SCHEMA_VERSION


class CheckFailedError(Exception):
    """Raised when a job's validation check fails."""

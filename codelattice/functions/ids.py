"""Deterministic ids: name-based UUIDs derived from a file's path and syntax, stable across runs."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# UUID namespace shared by all ids.
NAMESPACE = uuid.UUID("6ba7b810-9dad-11d1-80b4-00c04fd430c8")


def uuid5(name: Column) -> Column:
    """Return the lowercase version 5 UUID (RFC 4122) of a string, or null for null input."""
    digest = F.sha1(F.concat(F.lit(NAMESPACE.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    dash = F.lit("-")
    return F.concat(
        F.substring(digest, 1, 8),
        dash,
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        dash,
        variant,
        F.substring(digest, 18, 3),
        dash,
        F.substring(digest, 21, 12),
    )


def node_id_key(file_path: Column | str, ast_path: Column | str) -> Column:
    """Build the key that is hashed into a node id."""
    return F.concat(file_path, F.lit(":"), ast_path)


def edge_id_key(
    file_path: Column | str,
    source_id: Column | str,
    target_id: Column | str,
    edge_type: Column | str,
) -> Column:
    """Build the key that is hashed into an edge id."""
    colon = F.lit(":")
    return F.concat(
        file_path, colon, source_id, F.lit("->"), target_id, colon, edge_type
    )


def error_id_key(file_path: Column | str) -> Column:
    """Build the key that is hashed into an error record id. Metadata records use the path alone."""
    return F.concat(file_path, F.lit(":error"))


def node_id(file_path: Column | str, ast_path: Column | str) -> Column:
    """Return the id of the node at the given AST path in a file."""
    return uuid5(node_id_key(file_path, ast_path))

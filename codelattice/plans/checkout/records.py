"""Jobs that parse a checkout's source files into one table per record type."""

from pyspark.sql import DataFrame, SparkSession

from codelattice.model import Stamp
from codelattice.operators import edges
from codelattice.operators.classification import source_files
from codelattice.operators.extraction import (
    error_records,
    graph_sizes,
    metadata_records,
    parse_outcomes,
)
from codelattice.operators.syntax import ERROR_COLUMNS, POSITION
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.snapshots import write_snapshot
from codelattice.sources.tables import read_checkout

SHORT_HASH_LENGTH = 12


def _parse_checkout_nodes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    files = source_files(read_checkout(spark, data_dir))
    nodes = edges.nodes_with_ids(files, *attributes)
    return nodes.select("id", "file_path", "type", *attributes)


def _parse_checkout_edges(
    spark: SparkSession, data_dir: str, kind: edges.EdgeKind
) -> DataFrame:
    files = source_files(read_checkout(spark, data_dir))
    nodes = edges.nodes_with_ids(files, kinds=[kind], types=kind.node_types)
    return edges.build_edges(nodes, kind)


def extract_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every AST node in the source files with its AST path, position and id.

    Includes operator and context nodes. Lines are 1-based; columns are 0-based UTF-8 byte offsets.
    """
    return _parse_checkout_nodes(spark, data_dir, "ast_path", *POSITION)


def node_code_and_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node with its source snippet and its identifier or formatted constant value."""
    return _parse_checkout_nodes(spark, data_dir, "code", "name", "const_value")


def tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every node to its parent with an AST edge."""
    return _parse_checkout_edges(spark, data_dir, edges.AST)


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each file's statements and expressions in pre-order with CFG edges.

    Branches are not modeled. Use ``branching_flow_edges`` for the full control flow graph.
    """
    return _parse_checkout_edges(spark, data_dir, edges.CFG)


def def_use_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each read of a name to its closest preceding assignment in the file with a DFG edge.

    Treats each file as a single scope. Use ``reaching_definitions`` to respect scopes and branches.
    """
    return _parse_checkout_edges(spark, data_dir, edges.DFG)


def call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each function to the calls inside it with CALL edges labeled with the callee name."""
    return _parse_checkout_edges(spark, data_dir, edges.CALL)


def all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all AST, CFG, DFG and CALL edges, parsing each source file only once."""
    elements = edges.graph_elements(source_files(read_checkout(spark, data_dir)))
    return elements.filter("element = 'edge'").select(
        "id", "file_path", "source_id", "target_id", "type", "callee"
    )


def file_metadata_records(
    spark: SparkSession, data_dir: str, stamp: Stamp | None = None
) -> DataFrame:
    """Build a metadata record (id, size, hash, line count) for each successfully parsed file."""
    outcomes = parse_outcomes(source_files(read_checkout(spark, data_dir)))
    return metadata_records(outcomes, stamp or Stamp()).select(
        "file_path",
        "id",
        "size_bytes",
        "sha256",
        "num_lines",
        "status",
        "schema_version",
        "processed_at",
    )


def parse_errors(
    spark: SparkSession, data_dir: str, stamp: Stamp | None = None
) -> DataFrame:
    """Build an error record for each source file that cannot be read or parsed."""
    outcomes = parse_outcomes(source_files(read_checkout(spark, data_dir)))
    records = error_records(outcomes, stamp or Stamp())
    return records.select("file_path", "id", *ERROR_COLUMNS, "schema_version")


def parse_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each parsed file's lines, nodes and edges by kind, and write the result as CSV."""
    stats = (
        graph_sizes(source_files(read_checkout(spark, data_dir)))
        .filter("error_type IS NULL")
        .selectExpr(
            "file_path",
            "num_lines",
            f"left(sha256, {SHORT_HASH_LENGTH}) AS sha256_short",
            "nodes",
            "edges",
            "ast_edges",
            "cfg_edges",
            "dfg_edges",
            "call_edges",
        )
    )
    return write_snapshot(
        stats, resolve_output_folder(spark, output_dir) / "parse_stats", "csv"
    )

"""Class and function analyses: symbol index, change detection, complexity and clone detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codelattice.functions.ids import node_id
from codelattice.functions.paths import last_segment, leading_segments
from codelattice.model import FUNCTION_TYPES
from codelattice.operators.classification import source_files
from codelattice.operators.keyed import lookup_join
from codelattice.operators.syntax import (
    enclosing_ancestors,
    nearest,
    parse_syntax_nodes,
)
from codelattice.plans.checkout.changes import changed_versions
from codelattice.session import checkpoint
from codelattice.sources.tables import read_checkout

DEFINITION_TYPES = ("ClassDef", *FUNCTION_TYPES)

# Each of these nodes adds one to a function's cyclomatic complexity.
BRANCH_TYPES = (
    "If",
    "IfExp",
    "For",
    "AsyncFor",
    "While",
    "ExceptHandler",
    "match_case",
    "comprehension",
    "BoolOp",
)

MIN_CLONE_NODES = 20


def _qualified_name() -> Column:
    names = F.regexp_extract_all(
        "ast_path", F.lit(rf"/(?:{'|'.join(DEFINITION_TYPES)})\[(.+?)]")
    )
    return F.array_join(names, ".").alias("qualified_name")


def symbol_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every class, method and function with its qualified name, parent and line range."""
    definitions = parse_syntax_nodes(
        source_files(read_checkout(spark, data_dir)),
        *("name", "ast_path", "start_line", "end_line", "has_docstring"),
        types=DEFINITION_TYPES,
        parent_depth=nearest(DEFINITION_TYPES, "depth"),
        parent_type=nearest(DEFINITION_TYPES, "type"),
    )
    kind_sql = "if(type = 'ClassDef', 'class', if(parent_type = 'ClassDef', 'method', 'function'))"
    parent_path = leading_segments("ast_path", F.col("parent_depth") + 1)
    return definitions.select(
        node_id("file_path", "ast_path").alias("id"),
        "file_path",
        F.expr(kind_sql).alias("kind"),
        "name",
        _qualified_name(),
        node_id("file_path", parent_path).alias("parent_id"),
        "start_line",
        "end_line",
        "has_docstring",
    )


def symbol_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed, modified and moved definitions, and map their old ids to new ids.

    Definitions are matched by qualified name, then by source order. Position, comment and
    formatting changes do not count as modifications. A file is skipped if either version fails to
    parse.
    """
    _, versions = changed_versions(spark, data_dir)
    keys = ["file_path", "is_new"]
    definitions = parse_syntax_nodes(
        versions,
        "ast_path",
        "tree_digest",
        keys=keys,
        types=DEFINITION_TYPES,
        failures=True,
    )
    name_window = Window.partitionBy(*keys, "qualified_name").orderBy("seq")
    version_aggs = (
        F.expr(f"max({column}) FILTER (WHERE is_new = {is_new}) AS {prefix}_{column}")
        for prefix, is_new in (("old", False), ("new", True))
        for column in ("id", "tree_digest")
    )
    change_sql = """
        CASE WHEN old_id IS NULL THEN 'added'
             WHEN new_id IS NULL THEN 'removed'
             WHEN old_tree_digest != new_tree_digest THEN 'modified'
             WHEN old_id != new_id THEN 'moved'
             ELSE 'unchanged' END AS change
    """
    symbol_id = node_id("file_path", "ast_path").alias("id")
    return (
        definitions.select(
            *keys, "seq", "error_type", "tree_digest", _qualified_name(), symbol_id
        )
        .withColumn(
            "failures", F.count("error_type").over(Window.partitionBy("file_path"))
        )
        .filter("failures = 0")
        .withColumn("occurrence", F.row_number().over(name_window))
        .groupBy("file_path", "qualified_name", "occurrence")
        .agg(*version_aggs)
        .selectExpr(
            "file_path", "qualified_name", "occurrence", change_sql, "old_id", "new_id"
        )
    )


def function_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's size, call count, cyclomatic complexity and nesting depth.

    Each node counts only toward its innermost enclosing function.
    """
    function_nodes = parse_syntax_nodes(
        source_files(read_checkout(spark, data_dir)),
        "depth",
        owner_depth=nearest(FUNCTION_TYPES, "depth"),
        owner_path=nearest(FUNCTION_TYPES, "statement_path"),
    ).filter("owner_depth IS NOT NULL")
    metrics = function_nodes.groupBy(
        "file_path", F.col("owner_path").alias("ast_path")
    ).agg(
        F.expr("count(*) AS own_nodes"),
        F.expr("count_if(type = 'Call') AS calls"),
        F.expr(f"1 + count_if(type IN {BRANCH_TYPES}) AS complexity"),
        F.expr("max(depth - owner_depth) AS max_depth"),
    )

    def extract_field(group: int) -> Column:
        return F.regexp_extract(
            last_segment("ast_path"), r"\[(.+)]@(\d+):\d+-(\d+):", group
        )

    return metrics.select(
        node_id("file_path", "ast_path").alias("id"),
        "file_path",
        extract_field(1).alias("name"),
        (extract_field(3).cast("int") - extract_field(2).cast("int") + 1).alias(
            "num_lines"
        ),
        *metrics.columns[2:],
    )


def _fingerprint_functions(files: DataFrame, min_nodes: int) -> DataFrame:
    """Return each function with its body size and a 128-bit structural fingerprint of the body.

    Node types and depths in pre-order uniquely determine a tree. Each node is hashed with its
    relative position and the hashes are XORed, which avoids collecting a function's nodes into a
    single value.
    """
    bodies = enclosing_ancestors([f"{kind}.body" for kind in FUNCTION_TYPES])
    owners_sql = (
        f"explode(if(type IN {FUNCTION_TYPES}, array_append(bodies, seq), bodies))"
    )
    function_nodes = (
        parse_syntax_nodes(files, "depth", "name", "statement_path", bodies=bodies)
        .withColumn("owner", F.expr(owners_sql))
        .selectExpr(
            "file_path",
            "owner",
            "type",
            "nullif(seq, owner) AS seq",
            "if(seq = owner, NULL, depth) AS depth",
            "if(seq = owner, struct(name, statement_path), NULL) AS header",
        )
    )
    body_window = Window.partitionBy("file_path", "owner")
    normalized_nodes = function_nodes.withColumns(
        {name: F.col(name) - F.min(name).over(body_window) for name in ("seq", "depth")}
    )
    hash_aggs = (
        F.expr(
            f"bit_xor(xxhash64({salt}, seq, depth, type)) FILTER (WHERE seq IS NOT NULL)"
        )
        for salt in (1, 2)
    )
    return (
        normalized_nodes.groupBy("file_path", "owner")
        .agg(
            F.first("header", ignorenulls=True).alias("header"),
            F.count("seq").alias("body_nodes"),
            F.struct(*hash_aggs).alias("shape"),
        )
        .filter(F.col("body_nodes") >= min_nodes)
        .select(
            node_id("file_path", "header.statement_path").alias("id"),
            "file_path",
            "header.name",
            "body_nodes",
            "shape",
        )
    )


def function_clones(
    spark: SparkSession, data_dir: str, min_nodes: int = MIN_CLONE_NODES
) -> DataFrame:
    """Group functions whose bodies differ only in identifiers and constants."""
    files = source_files(read_checkout(spark, data_dir))
    functions = checkpoint(_fingerprint_functions(files, min_nodes))
    groups = functions.groupBy("body_nodes", "shape").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        functions, groups.filter("group_size > 1"), ["body_nodes", "shape"]
    ).select("id", "file_path", "name", "body_nodes", "group_id", "group_size")

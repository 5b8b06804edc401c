"""Per-file and per-folder inventory of the graph and metadata stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.paths import ancestor_folders, segments
from codelattice.operators.documents import get_latest_documents
from codelattice.sources.tables import read_nodes, read_table


def _aggregate_nodes_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_nodes(spark, data_dir, "file_path", "event_time")
        .filter("file_path IS NOT NULL")
        .groupBy("file_path")
        .agg(F.count("*").alias("nodes"), F.max("event_time").alias("graph_time"))
    )


def metadata_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's document count and latest document. Duplicates indicate appends."""
    latest_documents = get_latest_documents(
        read_table(spark, data_dir, "source_metadata").select(
            "file_path", "doc_id", "sha256", "processed_at"
        ),
        F.count("*").alias("documents"),
        F.count_distinct("sha256").alias("distinct_hashes"),
    )
    return latest_documents.selectExpr(
        "file_path",
        "documents",
        "distinct_hashes",
        "documents = 1 AS single_document",
        "doc_id",
        "sha256 AS latest_sha256",
        "processed_at AS latest_time",
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the graph and metadata stores to find files that are missing or stale in either."""
    metadata_by_file = (
        read_table(spark, data_dir, "source_metadata")
        .filter("file_path IS NOT NULL")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("documents"),
            F.max("processed_at").alias("metadata_time"),
        )
    )
    state = """
        CASE WHEN documents = 0 THEN 'graph_only'
             WHEN nodes = 0 THEN 'metadata_only'
             WHEN graph_time = metadata_time THEN 'in_sync'
             WHEN graph_time < metadata_time THEN 'graph_behind'
             WHEN graph_time > metadata_time THEN 'metadata_behind'
             ELSE 'unknown' END AS state
    """
    return (
        _aggregate_nodes_by_file(spark, data_dir)
        .join(metadata_by_file, "file_path", "full")
        .fillna(0, ["nodes", "documents"])
        .selectExpr(
            "file_path", state, "nodes", "documents", "graph_time", "metadata_time"
        )
    )


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file, byte, line and graph node counts per folder, including subfolders."""
    documents = read_table(spark, data_dir, "source_metadata").select(
        "file_path", "doc_id", "size_bytes", "num_lines", "processed_at"
    )
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(segments("folder")))
    return (
        get_latest_documents(documents)
        .join(_aggregate_nodes_by_file(spark, data_dir), "file_path", "left")
        .withColumn("folder", F.explode(ancestor_folders("file_path")))
        .groupBy("folder")
        .agg(
            depth.alias("depth"),
            F.expr("count(*) AS files"),
            F.expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
            F.expr("coalesce(sum(num_lines), 0) AS total_lines"),
            F.expr("coalesce(sum(nodes), 0) AS nodes"),
            F.expr("max(processed_at) AS latest_time"),
        )
    )

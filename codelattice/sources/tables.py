"""Input table schemas and readers. Each is a ``NAME.parquet`` file or folder in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.paths import normalize_slashes
from codelattice.session import get_shuffle_partitions, ensure_min_parallelism

SCHEMAS = {
    "repo_files": "path string, content binary, modified_at timestamp",
    "service_files": "path string, content binary, modified_at timestamp",
    "file_edits": "edit_id bigint, file_path string, content binary, edited_at timestamp",
    "parse_requests": "request_id bigint, path string, requested_at timestamp",
    "broker_topics": (
        "topic string, num_partitions int, replication_factor int, retention_hours int"
    ),
    "topic_log": (
        "topic string, partition_id int, msg_offset bigint, msg_key string, msg_value string, "
        "origin_file string, logged_at timestamp"
    ),
    "graph_nodes": (
        "id string, type string, label string, file_path string, start_line int, "
        "start_column int, end_line int, end_column int, code string, name string, "
        "schema_version string, event_time timestamp"
    ),
    "graph_edges": (
        "id string, source_id string, target_id string, type string, callee string, "
        "schema_version string, event_time timestamp"
    ),
    "source_metadata": (
        "doc_id bigint, id string, file_path string, size_bytes bigint, sha256 string, "
        "num_lines int, processed_at timestamp, status string, schema_version string, "
        "event_time timestamp"
    ),
    "checkpoint_files": "path string, content string, modified_at timestamp",
}

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def parse_column_names(schema: str) -> list[str]:
    """Return the column names in a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]


NODE_COLUMNS = parse_column_names(SCHEMAS["graph_nodes"])
EDGE_COLUMNS = parse_column_names(SCHEMAS["graph_edges"])
LOG_COLUMNS = parse_column_names(SCHEMAS["topic_log"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without deduplicating it."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """Return a glob matching one table. Streaming sources need a glob to read a single file."""
    return f"{data_dir}/{{{name}.parquet}}"


def stream_files(
    spark: SparkSession, pattern: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files, oldest first, in micro-batches of at most ``batch_bytes``."""
    limit = batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The default maxFileAge would skip files copied in with a modification time over a week old.
    reader = spark.readStream.options(maxBytesPerTrigger=limit, maxFileAge="36500d")
    return reader.schema(schema).parquet(pattern)


def read_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all checkout files as ``file_path`` (with normalized slashes) and ``content``."""
    files = ensure_min_parallelism(read_table(spark, data_dir, "repo_files"), "path")
    return files.select(normalize_slashes("path").alias("file_path"), "content")


def read_merged_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge checkout and service files. Service files take precedence on path conflicts."""
    repo_df, service_df = (
        read_table(spark, data_dir, name).select(
            normalize_slashes("path").alias("file_path"), "content"
        )
        for name in ("repo_files", "service_files")
    )
    num_partitions = get_shuffle_partitions(spark)
    repo_df, service_df = (
        df.repartition(num_partitions, "file_path") for df in (repo_df, service_df)
    )
    return repo_df.join(service_df, "file_path", "left_anti").union(service_df)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``topic_log`` partitioned for decode-heavy jobs, keeping adjacent offsets colocated."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "topic_log"), F.shiftright("msg_offset", 8)
    )


def read_nodes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read distinct nodes with their ID and the given columns."""
    return read_table(spark, data_dir, "graph_nodes").select("id", *columns).distinct()


def read_edges(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read distinct edges with their ID, source and target IDs, and the given columns."""
    edges = read_table(spark, data_dir, "graph_edges")
    return edges.select("id", "source_id", "target_id", *columns).distinct()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)

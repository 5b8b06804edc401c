"""Export live stores as input tables so that any batch job can run on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codelattice.model import PARTITION_KEYS, TOPICS
from codelattice.operators.keyed import with_expected_rows
from codelattice.plans.checkout.loading import Stores
from codelattice.sources.filesystem import Folder
from codelattice.sources.message_log import FolderLog, MessageLog
from codelattice.sources.source_folder import read_folder
from codelattice.sources.tables import SCHEMAS, empty_dataframe
from codelattice.streaming.sinks import EventSink


def _compute_end_offsets(sink: EventSink, log: FolderLog) -> DataFrame:
    """Compute the sink's end ``offsets`` after each file source batch (``listing``) it consumed.

    Offsets use the broker's format. A batch may read a segment's files in any order, so they are
    cumulative message counts, which equal the next offset at the end of a segment.
    """
    source_log = sink.folder.spark.read.schema("path string, batchId bigint").json(
        (sink.checkpoint_folder / "sources/0").path
    )
    consumed_files = source_log.filter("path IS NOT NULL").selectExpr(
        "substring_index(path, '/', -1) AS file", "batchId AS listing"
    )
    counts = (
        log.read()
        .filter(F.col("topic").isin(*sink.topics))
        .groupBy(*PARTITION_KEYS, F.col("_metadata.file_name").alias("file"))
        .count()
        .join(consumed_files.distinct(), "file")
        .groupBy(*PARTITION_KEYS, "listing")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy(*PARTITION_KEYS).orderBy("listing")
    last_batch_id = consumed_files.agg(F.max("listing")).first()[0]
    unchanged_until = F.coalesce(
        F.lead("listing").over(window) - 1, F.lit(last_batch_id)
    )
    return (
        counts.withColumns(
            {"end": F.sum("count").over(window), "until": unchanged_until}
        )
        .withColumn("listing", F.explode(F.sequence("listing", "until")))
        .groupBy("listing", "topic")
        .agg(F.expr("map_from_entries(collect_list((partition_id, end))) AS ends"))
        .groupBy("listing")
        .agg(
            F.expr("to_json(map_from_entries(collect_list((topic, ends)))) AS offsets")
        )
    )


def _build_checkpoint_files(
    sink_name: str, sink: EventSink, log: MessageLog
) -> DataFrame:
    """Read a sink's checkpoint files, converting any file source offsets to broker offsets."""
    files = read_folder(
        sink.folder.spark, sink.checkpoint_folder.path, suffix=""
    ).selectExpr(
        f"'{sink_name}/' || file_path AS path",
        "try_validate_utf8(content) AS content",
        "current_timestamp() AS modified_at",
    )
    if (
        not isinstance(log, FolderLog)
        or not (sink.checkpoint_folder / "sources/0").names()
    ):
        return files
    pattern = r'\{"logOffset":(\d+)\}'
    translated = F.regexp_replace(
        "content", F.lit(pattern), F.coalesce("offsets", F.lit("{}"))
    )
    return (
        files.withColumn(
            "listing", F.regexp_extract("content", pattern, 1).try_cast("bigint")
        )
        .join(_compute_end_offsets(sink, log), "listing", "left")
        .select("path", translated.alias("content"), "modified_at")
    )


def _infer_topic_partitions(log: DataFrame) -> DataFrame:
    """Infer the partition count of each of the four topics from its messages."""
    partition_counts = log.groupBy("topic").agg(
        F.expr("max(partition_id) + 1 AS num_partitions")
    )
    topics = with_expected_rows(partition_counts, "topic", TOPICS).fillna(1)
    return topics.withColumn("replication_factor", F.lit(1))


def export_tables(
    stores: Stores, target: Folder, checkout: DataFrame | None = None
) -> None:
    """Export the log, stores, checkpoints and optional checkout to a new data folder.

    Tables with no source, such as ``file_edits``, are written empty.
    """
    sinks = {"graph_sink": stores.graph, "metadata_sink": stores.metadata}
    sources = {
        "repo_files": (
            [checkout.withColumnRenamed("file_path", "path")] if checkout else []
        ),
        "topic_log": [stores.log.read()],
        "broker_topics": [_infer_topic_partitions(stores.log.read())],
        "graph_nodes": [stores.graph.nodes.read()],
        "graph_edges": [stores.graph.edges.read()],
        "source_metadata": [
            stores.metadata.documents.read().withColumn(
                "doc_id", F.monotonically_increasing_id()
            )
        ],
        "checkpoint_files": [
            _build_checkpoint_files(name, sink, stores.log)
            for name, sink in sinks.items()
            if sink.checkpoint_folder.names()
        ],
    }
    for name, schema in SCHEMAS.items():
        table = empty_dataframe(target.spark, schema)
        for df in sources.get(name, []):
            table = table.union(df.to(table.schema))
        target.add(f"{name}.parquet", table.write.parquet)

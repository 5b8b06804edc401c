"""Stateful log monitors: distinct events, throughput, error bursts and run completeness.

Messages can arrive weeks late and must still be counted, so these streams have no watermark.
State is partitioned by key across executors and stored on disk in RocksDB. Each micro-batch
writes only the rows it changed.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from codelattice.functions.times import to_micros, micros_between, time_bucket
from codelattice.model import EDGES, ERRORS, METADATA, NODES, TOPICS
from codelattice.operators.messages import decode, select_events
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.keyed_table import KeyedTable, keep_latest
from codelattice.sources.message_log import LogDump, LogSource
from codelattice.sources.tables import parse_column_names
from codelattice.streaming.consumer import Consumer

LATENESS_THRESHOLD = timedelta(seconds=10)
BURST_GAP = timedelta(minutes=10)


class DistinctEvents(Consumer[LogSource]):
    """Deduplicates events by topic, ID and event time, appending each to a table exactly once."""

    name = "distinct_events"
    _SCHEMA = "topic string, id string, event_time timestamp, msg_offset bigint"

    def writer(self, source: LogSource) -> DataStreamWriter:
        return (
            select_events(source.stream(TOPICS), TOPICS, "id", "event_time")
            .filter("id IS NOT NULL AND event_time IS NOT NULL")
            .select(parse_column_names(self._SCHEMA))
            .dropDuplicates(["topic", "id", "event_time"])
            .writeStream.format("parquet")
            .option("path", (self.folder / "events").path)
        )

    def read(self) -> DataFrame:
        """Read the events written so far."""
        return self.folder.spark.read.schema(self._SCHEMA).parquet(
            (self.folder / "events").path
        )


class _RunningTotals(Consumer[LogSource]):
    """Upserts a streaming aggregation into a table. Replaying a batch is idempotent."""

    keys: str
    measures: str

    @abstractmethod
    def totals(self, source: LogSource) -> DataFrame:
        """Build the streaming aggregation with the columns in ``keys`` and ``measures``."""

    @property
    def _table(self) -> KeyedTable:
        schema = f"{self.keys}, {self.measures}, batch_id bigint"
        merge = keep_latest(parse_column_names(self.keys), ["batch_id"])
        return KeyedTable(self.folder / "totals", schema, merge)

    def writer(self, source: LogSource) -> DataStreamWriter:
        return (
            self.totals(source)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Read the aggregates as of the latest batch."""
        return self._table.read().drop("batch_id")


class TopicThroughput(_RunningTotals):
    """Counts deliveries, bytes, events and late events per topic and arrival hour."""

    name = "topic_throughput"
    keys = "topic string, hour_start timestamp"
    measures = (
        "deliveries bigint, payload_bytes bigint, events bigint, late_events bigint"
    )

    def totals(self, source: LogSource) -> DataFrame:
        is_late = micros_between("event_time", "logged_at") > to_micros(
            LATENESS_THRESHOLD
        )
        return (
            decode(source.stream(), ["event_time"])
            .groupBy(
                "topic",
                time_bucket("logged_at", timedelta(hours=1)).alias("hour_start"),
            )
            .agg(
                F.expr("count(*) AS deliveries"),
                F.expr("coalesce(sum(octet_length(msg_value)), 0) AS payload_bytes"),
                F.expr("count_if(problem IS NULL) AS events"),
                F.count_if(is_late).alias("late_events"),
            )
        )


class ErrorBursts(_RunningTotals):
    """Sessionizes each file's errors into bursts separated by more than ``BURST_GAP``.

    The stream aggregates over tumbling windows (``slot``) of length ``BURST_GAP``, since errors
    in one window always belong to the same burst. This spreads a file in a retry loop across many
    keys, and a late error updates only one window. Windows are merged into bursts on read; each
    file has at most 144 windows per day.
    """

    name = "error_bursts"
    keys = "file_path string, slot timestamp"
    measures = "first_error timestamp, last_error timestamp, failures bigint"

    def totals(self, source: LogSource) -> DataFrame:
        return (
            select_events(source.stream([ERRORS]), [ERRORS], "file_path", "occurred_at")
            .filter("occurred_at IS NOT NULL")
            .select("file_path", "occurred_at")
            .dropDuplicates()
            .groupBy("file_path", time_bucket("occurred_at", BURST_GAP).alias("slot"))
            .agg(
                F.min("occurred_at").alias("first_error"),
                F.max("occurred_at").alias("last_error"),
                F.count("*").alias("failures"),
            )
        )

    def read(self) -> DataFrame:
        file_window = Window.partitionBy("file_path").orderBy("slot")
        gap_micros = micros_between(
            F.lag("last_error").over(file_window), "first_error"
        )
        return (
            super()
            .read()
            .withColumn(
                "burst", F.count_if(gap_micros > to_micros(BURST_GAP)).over(file_window)
            )
            .groupBy("file_path", "burst")
            .agg(
                F.min("first_error").alias("burst_start"),
                F.max("last_error").alias("burst_end"),
                F.sum("failures").alias("failures"),
            )
            .drop("burst")
        )


class EmissionCompleteness(_RunningTotals):
    """Checks that each parser run has its metadata and one AST edge per non-root node.

    All three topics are counted in one aggregation to avoid waiting on a stream-stream join.
    """

    name = "emission_completeness"
    keys = "origin_file string, event_time timestamp"
    measures = "nodes bigint, edges bigint, ast_edges bigint, has_metadata boolean"

    def totals(self, source: LogSource) -> DataFrame:
        topics = [NODES, EDGES, METADATA]
        return (
            select_events(
                source.stream(topics), topics, "id", "type", "file_path", "event_time"
            )
            .selectExpr(
                f"if(topic = '{METADATA}', file_path, origin_file) AS origin_file",
                "event_time",
                "topic",
                "id",
                f"topic = '{EDGES}' AND type <=> 'AST' AS is_tree_edge",
            )
            .filter("origin_file IS NOT NULL AND event_time IS NOT NULL")
            .dropDuplicates()
            .groupBy("origin_file", "event_time")
            .agg(
                F.expr(f"count_if(topic = '{NODES}') AS nodes"),
                F.expr(f"count_if(topic = '{EDGES}') AS edges"),
                F.expr("count_if(is_tree_edge) AS ast_edges"),
                F.expr(f"any(topic = '{METADATA}') AS has_metadata"),
            )
        )

    def read(self) -> DataFrame:
        emissions = super().read().filter("nodes + edges > 0").drop("edges")
        return emissions.withColumn(
            "complete", F.expr("has_metadata AND ast_edges = nodes - 1")
        )


def stream_distinct_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event stream for append-only consumers."""
    monitor = DistinctEvents(resolve_output_folder(spark, output_dir))
    return monitor.catch_up(LogDump(spark, data_dir)).read()


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor volume and lateness per topic and hour. Duplicate rows count as deliveries."""
    monitor = TopicThroughput(resolve_output_folder(spark, output_dir))
    return monitor.catch_up(LogDump(spark, data_dir)).read()


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each file's errors into bursts so that a retry loop raises a single alert."""
    monitor = ErrorBursts(resolve_output_folder(spark, output_dir))
    return monitor.catch_up(LogDump(spark, data_dir)).read()


def stream_emission_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether all messages have arrived for each file and parser run."""
    monitor = EmissionCompleteness(resolve_output_folder(spark, output_dir))
    return monitor.catch_up(LogDump(spark, data_dir)).read()

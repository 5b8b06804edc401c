"""Message logs backed by Kafka, or by Parquet files of the same schema when there is no broker."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codelattice.model import METADATA, PARTITION_KEYS, TOPICS
from codelattice.operators.keyed import broadcast_if_small
from codelattice.session import checkpoint_with_count, ensure_min_parallelism
from codelattice.sources.filesystem import COMPACT_PARQUET, Folder
from codelattice.sources.snapshots import (
    get_current_version,
    read_snapshot,
    list_versions,
    write_snapshot,
)
from codelattice.sources.tables import (
    LOG_COLUMNS,
    SCHEMAS,
    empty_dataframe,
    read_table,
    stream_files,
    table_glob,
)

ORIGIN_HEADER = "origin_file"

_POSITION_SCHEMA = "topic string, partition_id int, msg_offset bigint"
# monotonically_increasing_id() stores the row index in these low bits, below the partition ID.
_ROW_BITS = 33
# Just under a million messages at FolderLog's compression ratio.
_BATCH_BYTES_PER_CORE = 48 * 1024 * 1024


class LogSource(Protocol):
    """A source of messages with the ``topic_log`` schema."""

    def read(self) -> DataFrame:
        """Read all currently available messages as a batch."""

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream the given topics (all by default) from the earliest available offset."""

    def listed_topics(self) -> list[str]:
        """Return the topics in ``TOPICS`` that exist in this source."""


class MessageLog(LogSource, Protocol):
    """A writable message log."""

    def append(self, messages: DataFrame) -> None:
        """Publish rows of ``topic, msg_key, msg_value, origin_file`` to the topics in ``TOPICS``.

        The input is evaluated more than once, so its partitioning must be deterministic.
        """


def _stream_topics(
    spark: SparkSession, pattern: str, topics: Sequence[str], batch_bytes: int | None
) -> DataFrame:
    messages = stream_files(spark, pattern, SCHEMAS["topic_log"], batch_bytes)
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def _row_index_in_lane(num_lanes: int) -> Column:
    """Return each row's zero-based index within its Spark partition and ``lane``.

    A lane identifies a topic partition. No rows are buffered: each ``monotonically_increasing_id``
    call is an independent counter that advances only when its CASE branch is evaluated.
    """
    branches = (
        f"WHEN {lane} THEN monotonically_increasing_id()" for lane in range(num_lanes)
    )
    return F.expr(f"CASE lane {' '.join(branches)} END") % 2**_ROW_BITS


@dataclass(frozen=True)
class LogDump:
    """A read-only log backed by the ``topic_log`` table in a data directory."""

    spark: SparkSession
    data_dir: str
    batch_bytes: int | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["topic_log"]).parquet(self._pattern())

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        messages = _stream_topics(self.spark, self._pattern(), topics, self.batch_bytes)
        return ensure_min_parallelism(messages, "msg_offset", scan=self.read())

    def listed_topics(self) -> list[str]:
        topics_df = read_table(self.spark, self.data_dir, "broker_topics")
        (names,) = (
            topics_df.filter(F.col("topic").isin(*TOPICS))
            .agg(F.collect_set("topic"))
            .first()
        )
        return [topic for topic in TOPICS if topic in names]

    def _pattern(self) -> str:
        return table_glob(self.data_dir, "topic_log")


@dataclass(frozen=True)
class FolderLog:
    """A single-writer, file-based log that writes one Parquet segment per append.

    Segments preserve the input order, so messages from the same source file stay colocated.
    Streams read at most ``batch_bytes`` per micro-batch, and edges rarely land in a different
    batch from their nodes.
    """

    folder: Folder
    partitions: int = 6
    batch_bytes: int | None = None

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if get_current_version(self.folder) is None:
            return empty_dataframe(spark, SCHEMAS["topic_log"])
        return spark.read.schema(SCHEMAS["topic_log"]).parquet(self._pattern())

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        spark = self.folder.spark
        limit = (
            self.batch_bytes
            or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return _stream_topics(spark, self._pattern(), topics, limit)

    def listed_topics(self) -> list[str]:
        return list(TOPICS) if get_current_version(self.folder) else []

    def append(self, messages: DataFrame) -> None:
        self.add_segment(self._with_positions(messages))

    def add_segment(self, messages: DataFrame) -> None:
        """Append messages that already have partitions and offsets, e.g. from another log."""
        write_snapshot(messages.select(LOG_COLUMNS), self.folder, **COMPACT_PARQUET)

    def read_last_segment(self) -> DataFrame:
        """Read the messages written by the latest append."""
        return read_snapshot(self.folder, SCHEMAS["topic_log"])

    def _pattern(self) -> str:
        return (self.folder / "v*").path

    def _last_offsets(self) -> DataFrame:
        """Return the max ``msg_offset`` per partition, cached on disk to scan each segment once."""
        spark = self.folder.spark
        cache = self.folder / "last_offsets"
        cached_version = get_current_version(cache) or ""
        cached_df = (
            read_snapshot(cache, _POSITION_SCHEMA)
            if cached_version
            else empty_dataframe(spark, _POSITION_SCHEMA)
        )
        new_segments = [
            name for name in list_versions(self.folder) if name > cached_version
        ]
        if not new_segments:
            return cached_df
        new_df = spark.read.schema(_POSITION_SCHEMA).parquet(
            *((self.folder / name).path for name in new_segments)
        )
        max_offsets = (
            new_df.union(cached_df)
            .groupBy(*PARTITION_KEYS)
            .agg(F.max("msg_offset").alias("msg_offset"))
        )
        cache.add(new_segments[-1], max_offsets.write.parquet)
        return read_snapshot(cache, _POSITION_SCHEMA)

    def _with_positions(self, messages: DataFrame) -> DataFrame:
        """Assign each message a log partition by key hash and the next offset in that partition.

        Messages are never shuffled or sorted. A first pass counts the rows in each Spark partition
        (``split``) per topic partition (``lane``). Cumulative counts then give each split's
        starting offsets. Order is preserved because adjacent messages share IDs and compress well.
        """
        lane_expr = (
            f"array_position(array{TOPICS}, topic) * {self.partitions} + partition_id"
        )
        num_lanes = (len(TOPICS) + 1) * self.partitions
        assigned_df = messages.withColumn(
            "partition_id", F.expr(f"int(pmod(xxhash64(msg_key), {self.partitions}))")
        ).withColumn("lane", F.expr(lane_expr))

        running_count = F.sum("count").over(Window.partitionBy("lane").orderBy("split"))
        start_offsets, num_splits = checkpoint_with_count(
            assigned_df.withColumn("split", F.spark_partition_id())
            .groupBy(*PARTITION_KEYS, "lane", "split")
            .count()
            .join(self._last_offsets(), list(PARTITION_KEYS), "left")
            .withColumn(
                "shift",
                running_count - F.col("count") + F.expr("nvl(msg_offset + 1, 0)"),
            )
            .groupBy("split")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("lane", "shift"))).alias(
                    "shifts"
                )
            )
        )
        return (
            assigned_df.withColumns(
                {"split": F.spark_partition_id(), "row": _row_index_in_lane(num_lanes)}
            )
            .join(broadcast_if_small(start_offsets, num_splits), "split", "left")
            .withColumn("msg_offset", F.col("row") + F.expr("shifts[lane]"))
            .withColumn("logged_at", F.current_timestamp())
        )


def get_output_log(output: Folder) -> FolderLog:
    """Return the message log stored under an output folder."""
    return FolderLog(output / "log")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    header = f"named_struct('key', '{ORIGIN_HEADER}', 'value', binary(origin_file))"
    return messages.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", f"array({header}) AS headers"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_log`` schema."""
    return records.selectExpr(
        "topic",
        "partition AS partition_id",
        "offset AS msg_offset",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        f"string(get(filter(headers, h -> h.key = '{ORIGIN_HEADER}'), 0).value) AS origin_file",
        "timestamp AS logged_at",
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires the ``spark-sql-kafka-0-10`` package on the cluster."""

    spark: SparkSession
    servers: str
    batch_messages: int = 5_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, topics: Sequence[str] = ()) -> dict[str, str]:
        """Return reader options that start at the earliest offset and tolerate expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics or TOPICS),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return writer options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.retries": "5",
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, topics: Sequence[str] = ()) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.batch_messages
        )
        return from_kafka_records(
            reader.load(format="kafka", **self.source_options(topics))
        )

    def append(self, messages: DataFrame) -> None:
        """Publish messages, sending metadata last because it marks a file's run as complete."""
        is_metadata = F.col("topic") == METADATA
        for batch in (messages.filter(~is_metadata), messages.filter(is_metadata)):
            self.send(to_kafka_records(batch))

    def send(self, records: DataFrame) -> None:
        """Write records to Kafka, blocking until all are acknowledged."""
        records.write.save(format="kafka", **self.sink_options())

    def listed_topics(self) -> list[str]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.source_options().items():
            if name.startswith("kafka."):
                properties.put(name.removeprefix("kafka."), value)
        with closing(
            jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        ) as admin:
            names = admin.listTopics().names().get()
            return [topic for topic in TOPICS if topic in names]

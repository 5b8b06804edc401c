"""Consumer progress and lag derived from streaming checkpoints.

In a consumer's checkpoint directory, ``offsets/N`` records the planned end offsets of batch N and
``commits/N`` marks it as committed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codelattice.functions.evaluation import evaluate_once
from codelattice.functions.json_values import cast_variant, with_json_object
from codelattice.functions.paths import first_segment
from codelattice.model import PARTITION_KEYS
from codelattice.operators.keyed import broadcast_if_small, latest_per_key
from codelattice.operators.offsets import partial_message_counts, offset_word_index
from codelattice.operators.sequences import with_neighbours
from codelattice.session import checkpoint_with_count
from codelattice.sources.tables import read_table

# Each block spans 2 ** BLOCK_BITS offsets, or roughly 250,000 rows of partial counts.
BLOCK_BITS = 24

_BATCH_FILE_PATTERN = r"\A[^/]*/(offsets|commits)/(0|[1-9][0-9]{0,17})\z"


def _group_checkpoint_batches(files: DataFrame) -> DataFrame:
    """Group checkpoint files by consumer and batch. Unrecognized files get a null ``batch_id``."""
    return (
        files.select(
            first_segment("path").alias("consumer"),
            F.regexp_extract("path", _BATCH_FILE_PATTERN, 1).alias("kind"),
            F.regexp_extract("path", _BATCH_FILE_PATTERN, 2)
            .try_cast("bigint")
            .alias("batch_id"),
            F.get(F.split("content", "\n"), 2).alias("third_line"),
        )
        .groupBy("consumer", "batch_id")
        .agg(
            F.expr("bool_or(kind = 'offsets') AS planned"),
            F.expr("bool_or(kind = 'commits') AS committed"),
            F.expr("max(third_line) FILTER (WHERE kind = 'offsets') AS offsets_json"),
        )
    )


def _parse_batch_offsets(files: DataFrame) -> DataFrame:
    """Parse end ``offsets`` into a topic -> partition -> offset map, dropping malformed batches."""
    all_integers = """
        forall(map_values(offsets), ends -> forall(map_entries(ends),
            entry -> try_cast(entry.key AS int) IS NOT NULL AND entry.value IS NOT NULL))
    """

    def cast_offsets(_topic: Column, offsets: Column) -> Column:
        return F.transform_values(
            offsets, lambda _partition, offset: cast_variant(offset, "bigint")
        )

    offsets_by_topic = F.try_parse_json("offsets_json").try_cast(
        "map<string, map<string, variant>>"
    )
    return (
        with_json_object(
            _group_checkpoint_batches(files), F.col("offsets_json"), [], "whole"
        )
        .filter("whole IS NOT NULL")
        .withColumn(
            "offsets", evaluate_once(F.transform_values(offsets_by_topic, cast_offsets))
        )
        .filter(all_integers)
        .select("consumer", "batch_id", "committed", "offsets")
    )


def _explode_end_offsets(batches: DataFrame) -> DataFrame:
    return (
        batches.selectExpr("*", "explode(offsets) AS (topic, ends)")
        .selectExpr("*", "explode(ends) AS (partition_id, end_offset)")
        .withColumn("partition_id", F.col("partition_id").try_cast("int"))
        .drop("offsets", "ends")
    )


def summarize_progress(files: DataFrame) -> DataFrame:
    """Summarize each consumer's latest batches from checkpoint ``path`` and ``content`` rows."""
    return (
        _group_checkpoint_batches(files)
        .groupBy("consumer")
        .agg(
            F.expr("count_if(planned) AS batches"),
            F.expr("max(batch_id) FILTER (WHERE planned) AS latest_batch"),
            F.expr("max(batch_id) FILTER (WHERE committed) AS committed_batch"),
            F.expr(
                "max_by(committed, batch_id) FILTER (WHERE planned) IS FALSE AS unfinished"
            ),
        )
        .withColumn(
            "resume_batch", F.expr("coalesce(latest_batch + if(unfinished, 0, 1), 0)")
        )
    )


def checkpoint_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's latest planned and committed batch, and where it would resume."""
    return summarize_progress(read_table(spark, data_dir, "checkpoint_files"))


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offset deltas per batch and partition. A rewind means messages are reprocessed."""
    offsets = _explode_end_offsets(
        _parse_batch_offsets(read_table(spark, data_dir, "checkpoint_files"))
    )
    ordered = with_neighbours(
        offsets, ["consumer", *PARTITION_KEYS], ["batch_id"], ["end_offset"]
    )
    return ordered.selectExpr(
        "consumer",
        "batch_id",
        *PARTITION_KEYS,
        "end_offset",
        "previous.end_offset AS previous_offset",
        "end_offset - previous.end_offset AS advance",
        "(end_offset < previous.end_offset) IS TRUE AS rewound",
        "committed",
    )


def _count_between_positions(
    log: DataFrame, positions: DataFrame, count: int
) -> DataFrame:
    """Pre-aggregate message counts so that no row spans a consumer position.

    Messages with the same offset word index as a position are counted individually.
    """
    boundary_words = positions.select(
        *PARTITION_KEYS, offset_word_index("first_offset"), F.lit(True).alias("is_near")
    )
    flagged = log.select("*", offset_word_index("msg_offset")).join(
        broadcast_if_small(boundary_words.distinct(), count),
        [*PARTITION_KEYS, "word"],
        "left",
    )
    return partial_message_counts(
        flagged, F.expr("if(is_near, msg_offset, NULL) AS single")
    )


def _with_remaining_totals(entries: DataFrame) -> DataFrame:
    """Return each consumer position with its unread count and oldest unread timestamp.

    Running totals are computed within each offset block first, then across blocks.
    """
    offset_window = Window.partitionBy(*PARTITION_KEYS, "block").orderBy(
        F.desc("first_offset")
    )
    running_totals = entries.withColumn(
        "block", F.shiftright("first_offset", BLOCK_BITS)
    ).withColumns(
        {
            "unread": F.sum("messages").over(offset_window),
            "oldest": F.min("logged_at").over(offset_window),
            "lowest": F.min(F.expr("if(messages > 0, first_offset, NULL)")).over(
                offset_window
            ),
            "is_block_total": F.lead("first_offset").over(offset_window).isNull(),
        }
    )
    block_window = Window.partitionBy(*PARTITION_KEYS).orderBy(F.desc("block"))
    later_blocks_window = block_window.rangeBetween(Window.unboundedPreceding, -1)
    partition_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_blocks_unread = F.sum(F.expr("if(is_block_total, unread, 0)")).over(
        later_blocks_window
    )
    totals = running_totals.filter(
        "consumer IS NOT NULL OR is_block_total"
    ).withColumns(
        {
            "unread": F.col("unread") + F.coalesce(later_blocks_unread, F.lit(0)),
            "oldest_unread": F.least(
                "oldest", F.min("oldest").over(later_blocks_window)
            ),
            "begin_offset": F.min("lowest").over(partition_window),
        }
    )
    return totals.filter("consumer IS NOT NULL")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer's unread messages and those that expired before being read.

    Joining consumers to messages would scan each partition once per consumer. Instead, consumer
    positions are unioned with message counts and lag is computed as a running total by offset.
    """
    committed = _parse_batch_offsets(
        read_table(spark, data_dir, "checkpoint_files")
    ).filter("committed")
    positions, num_positions = checkpoint_with_count(
        _explode_end_offsets(
            latest_per_key(committed, ["consumer"], ["batch_id"])
        ).selectExpr(
            *PARTITION_KEYS,
            "end_offset AS first_offset",
            "0 AS messages",
            "consumer",
            "batch_id",
        )
    )
    partial_counts = _count_between_positions(
        read_table(spark, data_dir, "topic_log"), positions, num_positions
    )
    return _with_remaining_totals(
        partial_counts.unionByName(positions, allowMissingColumns=True)
    ).selectExpr(
        "consumer",
        *PARTITION_KEYS,
        "batch_id",
        "first_offset AS next_offset",
        "unread",
        "oldest_unread",
        "greatest(begin_offset - first_offset, 0) AS expired",
    )

"""Exact distinct counts of log offsets, using bitmaps to avoid shuffling every message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codelattice.model import PARTITION_KEYS


def offset_word_index(offset_column: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains an offset, aliased as ``word``."""
    return F.shiftright(offset_column, 6).alias("word")


def partial_message_counts(log: DataFrame, *group_by: Column | str) -> DataFrame:
    """Return partial message counts, deduplicated by offset, for the caller to sum.

    Rows are grouped by log partition, ``word`` and the ``group_by`` columns. Offsets are recorded
    in the ``bits`` bitmap, which allows map-side aggregation without double counting. The result
    also has ``messages``, ``first_offset``, ``last_offset`` and the earliest ``logged_at``.
    """
    return (
        log.groupBy(*PARTITION_KEYS, offset_word_index("msg_offset"), *group_by)
        .agg(
            F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS bits"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("logged_at").alias("logged_at"),
        )
        .withColumn("messages", F.bit_count("bits"))
    )


def covered_offsets() -> Column:
    """Expand the bitmap of a ``partial_message_counts`` row into an ascending array of offsets."""
    return F.expr(
        "filter(sequence(first_offset, last_offset), n -> getbit(bits, int(n & 63)) = 1)"
    )

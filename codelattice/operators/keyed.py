"""Per-key aggregations and joins that handle data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class KeyShard:
    """One of ``total`` hash shards of the key space, for processing keys in multiple passes."""

    number: int = 0
    total: int = 1

    def of(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows in this shard. Every key, including null, maps to exactly one shard."""
        if self.total == 1:
            return df
        return df.filter(F.pmod(F.xxhash64(key), F.lit(self.total)) == self.number)


ALL_KEYS = KeyShard()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls lowest), plus any extra aggregates.

    Rows are reduced map-side first, so a hot key shuffles only one row per task.
    """
    if not aggregates:
        # Unlike aggregating a struct, a window lets Spark prune unused columns.
        latest_first = Window.partitionBy(*keys).orderBy(
            *map(F.desc_nulls_last, order_by)
        )
        ranked = df.withColumn("_rank", F.row_number().over(latest_first))
        return ranked.filter("_rank = 1").drop("_rank")
    values = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"), *aggregates
    )
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join with a DataFrame that may be skewed on the join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its key and would not be
    shuffled again, which would leave all rows of the hot key in a single task. Rebalancing it
    re-enables the skew join optimization. It is still broadcast if it turns out to be small.
    """
    return aggregated_df.hint("rebalance")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key, splitting hot keys across tasks."""
    return df.join(prepare_skew_join(lookup_df), on, how)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Drop wide rows with no match in ``keys_df`` at the scan, using a broadcast semi join.

    With too many keys to broadcast this would add a shuffle, so the downstream join filters instead.
    """
    if key_count > MAX_BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def with_endpoint(
    edges: DataFrame, nodes: DataFrame, endpoint: str, how: str = "inner"
) -> DataFrame:
    """Join edges to their 'source' or 'target' node, prefixing its columns with ``endpoint``.

    If ``nodes`` was just grouped or joined by ``id``, apply ``prepare_skew_join`` to it first.
    """
    prefixed = nodes.toDF(*(f"{endpoint}_{name}" for name in nodes.columns))
    return edges.join(prefixed, f"{endpoint}_id", how)


def with_endpoints(edges: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
    """Join edges to their source and target nodes. ``nodes`` must have one row per ``id``."""
    return with_endpoint(
        with_endpoint(edges, nodes, "source", how), nodes, "target", how
    )


def with_expected_rows(
    counts: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return exactly one row per expected value, with nulls where ``counts`` has no match."""
    expected = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return expected.join(counts, column, "left")

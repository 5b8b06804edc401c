"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is a shuffled stream of equal-sized blocks, and the mixture is a sequence of slots that
hold one block each. Block ``k`` (zero-based) of a source with weight ``w`` has release time
``floor(k / w)`` and deadline ``ceil((k + 1) / w)``. Assigning each slot to the released block with
the earliest deadline meets all deadlines, so after any ``t`` slots, every source is less than one
block away from ``w * t``. (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress".)

Weights are not rounded. Each source's block count at any slot can be computed without scheduling
the preceding slots, so tasks schedule slot ranges independently.
"""

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import gcd, inf, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codelattice.llm.corpus import deduplicate_by_id, read_corpus_table
from codelattice.session import get_shuffle_partitions
from codelattice.sources.tables import parse_column_names

_STEP_SLOTS = 65_536
_DOCUMENTS_PER_BUCKET = 100_000
_BUCKETS_PER_TASK = 4
SCHEDULE_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)
_SLOT_SCHEMA = "stream string, weight double, block bigint, release bigint, deadline bigint, slot bigint"


def to_integer_shares(weights: Mapping[str, float]) -> dict[str, int]:
    """Convert positive weights to the smallest integers in the exact ratio of their printed values."""
    exact_weights = {name: Fraction(str(weights[name])) for name in sorted(weights)}
    scale = lcm(*(weight.denominator for weight in exact_weights.values()))
    shares = {name: int(weight * scale) for name, weight in exact_weights.items()}
    divisor = gcd(*shares.values())
    return {name: share // divisor for name, share in shares.items()}


def _scheduling_window(block: int, share: int, period: int) -> tuple[int, int]:
    """Return the release time and deadline of a block."""
    return block * period // share, -(-(block + 1) * period // share)


def _backlogs(shares: Mapping[str, int], start: int, stop: int) -> np.ndarray:
    """Count the released but unscheduled blocks after each slot. No slot is ever idle."""
    period = sum(shares.values())
    prior_releases = 0
    releases = []
    for share in shares.values():
        first, last = (-(-slot * share // period) for slot in (start, stop))
        prior_releases += first
        releases += [
            scaled // share for scaled in range(first * period, last * period, period)
        ]
    release_counts = np.bincount(
        np.array(releases, np.int64) - start, minlength=stop - start
    )
    return prior_releases - start + np.cumsum(release_counts - 1)


def count_scheduled_blocks(shares: Mapping[str, int], slots: int) -> dict[str, int]:
    """Count the blocks scheduled for each source in the first ``slots`` slots.

    Only blocks released before that boundary and due after it are ambiguous. They have the lowest
    priority, so one is scheduled only when their number would otherwise exceed the backlog.
    """
    period = sum(shares.values())
    block_counts = {name: slots * share // period for name, share in shares.items()}
    candidates = sorted(
        (*_scheduling_window(block_counts[name], share, period), name)
        for name, share in shares.items()
        if slots * share % period
    )
    releases = np.array([release for release, _, _ in candidates], np.int64)
    min_backlogs = np.full(len(candidates), len(candidates))
    step = max(_STEP_SLOTS, len(shares))
    for start in range(releases.min(initial=slots), slots, step):
        stop = min(start + step, slots)
        latest_release_idx = (
            np.searchsorted(releases, np.arange(start, stop), "right") - 1
        )
        np.minimum.at(min_backlogs, latest_release_idx, _backlogs(shares, start, stop))
    ready_heap = []
    for (_, deadline, name), backlog in zip(candidates, min_backlogs):
        heapq.heappush(ready_heap, (deadline, name))
        while len(ready_heap) > backlog:
            block_counts[heapq.heappop(ready_heap)[1]] += 1
    return block_counts


def pfair_slots(
    shares: Mapping[str, int],
    block_counts: Mapping[str, int] | None = None,
    stop: int | None = None,
) -> dict[str, list[int]]:
    """Return each source's slots before ``stop``, resuming after ``block_counts`` scheduled blocks.

    Schedules one period by default. Deadline ties are broken by ascending source name.
    """
    period = sum(shares.values())
    slots = {name: [] for name in shares}
    block_counts = block_counts or dict.fromkeys(shares, 0)

    def get_next_block(name: str) -> tuple[int, int, str]:
        return (
            *_scheduling_window(
                block_counts[name] + len(slots[name]), shares[name], period
            ),
            name,
        )

    pending_heap = sorted(map(get_next_block, shares))
    ready_heap = []
    for slot in range(sum(block_counts.values()), period if stop is None else stop):
        while pending_heap and pending_heap[0][0] <= slot:
            heapq.heappush(ready_heap, heapq.heappop(pending_heap)[1:])
        _, name = heapq.heappop(ready_heap)
        slots[name].append(slot)
        heapq.heappush(pending_heap, get_next_block(name))
    return slots


def tempered_weights(
    sizes: Mapping[str, int], temperature: float = 2.0, max_epochs: float = 4.0
) -> dict[str, float]:
    """Compute temperature-scaled weights that upsample small sources.

    Each weight is ``size ** (1 / temperature)``, relative to the largest source. Weights are capped
    so that no source completes more than ``max_epochs`` epochs per epoch of the largest.
    """
    max_size = max(sizes.values(), default=1)
    relative_sizes = {name: size / max_size for name, size in sizes.items()}
    return {
        name: min(r ** (1 / temperature), r * max_epochs)
        for name, r in relative_sizes.items()
    }


def _generate_schedule_batches(
    shares: Mapping[str, int], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    period = sum(shares.values())
    block_counts = count_scheduled_blocks(shares, start)
    step = max(_STEP_SLOTS, len(shares))
    for batch_start in range(start, stop, step):
        rows = []
        for name, slots in pfair_slots(
            shares, block_counts, min(batch_start + step, stop)
        ).items():
            share = shares[name]
            for block, slot in enumerate(slots, block_counts[name]):
                rows.append(
                    (
                        name,
                        share / period,
                        block,
                        *_scheduling_window(block, share, period),
                        slot,
                    )
                )
            block_counts[name] += len(slots)
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), names=parse_column_names(_SLOT_SCHEMA)
        )


def _build_schedule(
    spark: SparkSession, shares: Mapping[str, int], start: int, stop: int
) -> DataFrame:
    """Return one row per slot in ``[start, stop)``, with the block assigned to it."""
    num_tasks = max(
        min(-(-(stop - start) // _STEP_SLOTS), get_shuffle_partitions(spark)), 1
    )
    bounds = [
        start + (stop - start) * task // num_tasks for task in range(num_tasks + 1)
    ]

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch["id"].to_pylist():
                yield from _generate_schedule_batches(
                    shares, bounds[task], bounds[task + 1]
                )

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        schedule_partition, _SLOT_SCHEMA
    )


def _slots_to_completion(
    spark: SparkSession, shares: Mapping[str, int], last_blocks: Mapping[str, int]
) -> int:
    """Return the number of slots needed to schedule the last block of every source."""
    if not last_blocks:
        return 0
    period = sum(shares.values())
    releases, deadlines = zip(
        *(
            _scheduling_window(last_blocks[name], shares[name], period)
            for name in last_blocks
        )
    )
    tail_df = _build_schedule(spark, shares, max(releases), max(deadlines))
    last_slots_df = tail_df.join(
        _table(spark, list(last_blocks.items()), "block"), ["stream", "block"]
    )
    return last_slots_df.agg(F.max("slot")).first()[0] + 1


def _table(spark: SparkSession, rows: list[tuple], *int_columns: str) -> DataFrame:
    """Build a broadcast lookup table with a ``stream`` column and the given integer columns."""
    schema = pa.schema({"stream": pa.string()} | dict.fromkeys(int_columns, pa.int64()))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return F.broadcast(spark.createDataFrame(table))


def _with_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's start offset within its source's shuffled stream.

    Each source is range-partitioned by the shuffle hash into buckets (the ``lane`` column), so only
    the bucket totals go through a single task. The offsets do not depend on the number of buckets.
    """
    bucketed_df = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "lane", F.expr("shiftright((shiftright(draw, 32) + 2147483648) * lanes, 32)")
    )
    stream_window = Window.partitionBy("stream").orderBy("lane")
    bucket_starts_df = (
        bucketed_df.groupBy("stream", "lane")
        .agg(F.sum("size").alias("size"))
        .withColumn("start", F.sum("size").over(stream_window) - F.col("size"))
        .drop("size")
    )
    bucket_window = Window.partitionBy("stream", "lane").orderBy("draw", "doc_id")
    offsets_df = bucketed_df.withColumn(
        "within", F.sum("size").over(bucket_window) - F.col("size")
    )
    return offsets_df.join(bucket_starts_df, ["stream", "lane"]).withColumn(
        "offset", F.expr("start + within")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_size: int = 8,
    size: Column | None = None,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents so that every ``source`` tracks its weight throughout the sequence.

    An exhausted source restarts in a new epoch. Returns one row per document occurrence, with the
    input columns, the effective ``weight``, the source's ``epoch``, the ``block`` with its
    ``release``, ``deadline`` and ``slot``, and the sort key ``position``. Input columns with these
    names are replaced. The result depends on the seed, not on the partitioning.

    A null source is treated as ''. Sources without a positive weight are excluded, and the weight
    of a source without documents is redistributed to the others. Document text is not inspected.
    Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input produces no rows.

    :param weights: weights by source, on any scale; defaults to ``tempered_weights`` of their sizes.
    :param block_size: the size of a block, in documents or in the unit of ``size``.
    :param size: a document's size, such as its token count; null or less than 1 counts as 1. A
        document belongs to the block in which it starts.
    :param slots: the length of the mixture; defaults to just enough to include every document.
    """
    if block_size < 1 or not all(
        0 <= weight < inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "the block size must be positive, and weights finite and not negative"
        )
    spark = documents.sparkSession
    deduped_df = deduplicate_by_id(documents.drop(*SCHEDULE_COLUMNS), content="source")
    sizes_df = deduped_df.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("stream"),
        F.greatest(F.lit(1) if size is None else size, F.lit(1))
        .cast("bigint")
        .alias("size"),
    )
    source_stats = sizes_df.groupBy("stream").agg(F.count("*"), F.sum("size")).collect()
    totals = {name: total for name, _, total in source_stats}
    weights = tempered_weights(totals) if weights is None else weights
    shares = to_integer_shares(
        {name: weights[name] for name in totals if weights.get(name)}
    )
    if slots is None:
        last_blocks = {name: (totals[name] - 1) // block_size for name in shares}
        slots = _slots_to_completion(spark, shares, last_blocks)
    period = sum(shares.values())
    release_counts = {
        name: -(-slots * share // period) for name, share in shares.items()
    }

    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    docs_per_bucket = min(
        1 + sum(count for _, count, _ in source_stats) // num_buckets,
        _DOCUMENTS_PER_BUCKET,
    )
    streams = [
        (name, total, release_counts[name] * block_size, 1 + count // docs_per_bucket)
        for name, count, total in source_stats
        if name in shares
    ]
    sizes_df = sizes_df.join(
        _table(spark, streams, "total", "quota", "lanes"), "stream"
    )
    # Force a sort-merge join: Spark estimates the schedule's size from the small range of task ids
    # and would otherwise broadcast it.
    schedule_df = _build_schedule(spark, shares, 0, slots).hint("merge")
    return (
        _with_offsets(sizes_df, seed)
        .filter("offset < quota")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1 - offset) div total))")
        )
        .selectExpr(
            "*", "offset + epoch * total AS place", f"place div {block_size} AS block"
        )
        .join(schedule_df, ["stream", "block"])
        .join(deduped_df.select("doc_id", F.struct("*").alias("row")), "doc_id")
        .selectExpr(
            "row.*",
            "weight",
            "epoch",
            "block",
            "release",
            "deadline",
            "slot",
            f"slot * {block_size} + place % {block_size} AS position",
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of all documents in a mixture that upsamples small sources."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )

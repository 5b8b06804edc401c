"""Exact deduplication using a tree merge of sorted digest runs.

Texts are read once and never shuffled. Each partition sorts its digests into runs, which are
merged over the rounds of a ``MergeTree``. Each merge keeps one entry per distinct text, holding
the best id so far and a count, so heavily duplicated texts do not cause data skew.
"""

import heapq
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.llm.corpus import prepare_texts, read_documents
from codelattice.llm.merge_tree import MergeTree, Pieces
from codelattice.llm.words import WHITE_SPACE
from codelattice.operators.keyed import lookup_join
from codelattice.session import checkpoint_with_count

# Entries sort by deduplication key (digest, size and the secondary hash ``witness``), then by
# retention priority (negated length, id). The last field is the number of copies.
_ENTRY_FORMAT = "<32s5q"
_DEDUP_KEYS = ["digest", "size", "witness"]
_GROUPS_SCHEMA = (
    "digest binary, size bigint, witness bigint, keep_id bigint, group_size bigint"
)


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _deduplicate_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Deduplicate sorted entries on digest, size and secondary hash, summing their counts."""
    for _, group in groupby(entries, itemgetter(0, 1, 2)):
        *canonical, count = next(group)
        yield *canonical, count + sum(entry[-1] for entry in group)


def _merge_runs(pieces: list[bytes]) -> Iterator[tuple]:
    return _deduplicate_entries(
        heapq.merge(*(struct.iter_unpack(_ENTRY_FORMAT, run) for run in pieces))
    )


def _partition_entries(entries: Iterable[tuple], level: int, fan_in: int) -> Pieces:
    buckets = defaultdict(bytearray)
    divisor = fan_in**level
    for entry in entries:
        buckets[int.from_bytes(entry[0][:8]) // divisor % fan_in] += struct.pack(
            _ENTRY_FORMAT, *entry
        )
    return [(bucket_id, bytes(buffer)) for bucket_id, buffer in buckets.items()]


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], fan_in: int, run_entries: int
) -> Iterator[Pieces]:
    entries = (
        (digest, size, secondary_hash, -length, doc_id, 1)
        for batch in batches
        for doc_id, length, digest, size, secondary_hash in zip(
            *batch.to_pydict().values()
        )
    )
    for run in batched(entries, run_entries):
        yield _partition_entries(_deduplicate_entries(sorted(run)), 0, fan_in)


def _merge_and_repartition(pieces: list[bytes], level: int, fan_in: int) -> Pieces:
    return _partition_entries(_merge_runs(pieces), level, fan_in)


def _build_duplicate_groups(pieces: list[bytes]) -> pa.Table:
    columns = [*_DEDUP_KEYS, "keep_id", "group_size"]
    groups = [
        dict(zip(columns, (*dedup_key, doc_id, count)))
        for *dedup_key, _, doc_id, count in _merge_runs(pieces)
        if count > 1
    ]
    return pa.Table.from_pylist(
        groups, pa.schema(zip(columns, [pa.binary(), *[pa.int64()] * 4]))
    )


def find_exact_duplicates(
    documents: DataFrame,
    max_fan_in: int = 16,
    run_entries: int = 200_000,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the document with the most code points in its original text, breaking ties
    by smallest id. Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and the ``digest`` of the text without whitespace.

    Null, empty and blank texts form one group. Null and duplicate ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.

    :param max_fan_in: maximum number of nodes that exchange runs with each other per round.
    :param run_entries: number of entries a task sorts or merges at once.
    :param digest: hash function mapping a text to 32 bytes. To guard against collisions, the text
        size and an independent 64-bit hash must also match at every merge level.
    """
    normalized = reduce(
        lambda text, space: F.replace(text, F.lit(space)), WHITE_SPACE, F.col("text")
    )
    digests_df, num_docs = checkpoint_with_count(
        prepare_texts(documents)
        .select("doc_id", F.length("text").alias("length"), normalized.alias("bare"))
        .select(
            "doc_id",
            "length",
            digest(F.col("bare")).alias("digest"),
            F.octet_length("bare").cast("bigint").alias("size"),
            F.xxhash64("bare").alias("witness"),
        )
    )
    tree = MergeTree.over(
        max(digests_df.rdd.getNumPartitions(), num_docs // run_entries), max_fan_in
    )
    groups_df = tree.run(
        digests_df,
        partial(_build_sorted_runs, fan_in=tree.fan_in, run_entries=run_entries),
        partial(_merge_and_repartition, fan_in=tree.fan_in),
        _build_duplicate_groups,
        _GROUPS_SCHEMA,
    )
    return lookup_join(digests_df, groups_df, _DEDUP_KEYS, "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "digest",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical copy and the size of its duplicate group."""
    duplicates_df = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )

"""Remove passages duplicated from earlier documents using a distributed merge sort of suffixes.

Tasks sort their documents' suffixes into runs and shuffle them in front-coded form. Loser trees
merge the runs into slices of a suffix array with common prefix lengths, where duplicates are
adjacent. Although the array is sparse, every window of every document is checked byte for byte
(see ``suffix_sampling``). Hashes only determine how suffixes are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.llm.arrays import (
    offsets_from_counts,
    to_list_array,
    run_offsets,
    text_bytes,
    text_slices,
)
from codelattice.llm.corpus import prepare_texts, read_documents
from codelattice.llm.merge_tree import MergeTree, Pieces
from codelattice.llm.suffix_runs import (
    Suffixes,
    decode_run,
    encode_run,
    merge_runs,
    padded_rows,
    find_repeated_spans,
)
from codelattice.llm.suffix_sampling import (
    WINDOWS_PER_STEP,
    Anchors,
    WindowShape,
    sample_anchors,
    hash_at,
)
from codelattice.session import checkpoint_with_metrics, get_shuffle_partitions
from codelattice.sources.filesystem import resolve_output_folder

MAX_HOT_SEEDS = 100_000

# A seed counts as hot if it would fill about an eighth of a merge.
_PROBES_PER_MERGE, _HOT_PROBES = 64, 8
_REMAINDERS_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:int,stop:int>>, kept binary"


def _estimate_suffix_stats(
    texts: DataFrame, shape: WindowShape, run_suffixes: int
) -> tuple[int, np.ndarray]:
    """Estimate the suffix count and find the hot seeds. Both only affect load balancing."""
    stride = max(run_suffixes // _PROBES_PER_MERGE, 1)
    seeds_df = (
        texts.selectExpr(
            "binary(text) AS data",
            f"int(pmod(xxhash64(doc_id), {stride})) + 1 AS first",
            f"octet_length(text) - {shape.seed - 1} AS last",
        )
        .selectExpr(
            "data",
            f"if(first <= last, sequence(first, last, {stride}), NULL) AS places",
        )
        .selectExpr(
            f"explode(transform(places, at -> substr(data, at, {shape.seed}))) AS seed"
        )
    )
    counts_df, num_samples = checkpoint_with_metrics(
        seeds_df.groupBy("seed").count(), "coalesce(sum(count), 0)"
    )
    hot_seeds_df = counts_df.filter(F.col("count") >= _HOT_PROBES).orderBy(
        F.desc("count"), "seed"
    )
    seed_bytes = b"".join(
        row.seed for row in hot_seeds_df.limit(MAX_HOT_SEEDS).collect()
    )
    data = np.frombuffer(seed_bytes + bytes(8), np.uint8)
    hashes = hash_at(data, np.arange(0, len(seed_bytes), shape.seed), shape.seed)
    return 2 * num_samples * stride // (shape.reach + 2), np.sort(hashes)


def _group_by_digit(
    routes: np.ndarray, fan_in: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group routes by their lowest base-``fan_in`` digit, yielding (digit, ascending indexes)."""
    digits = (routes % fan_in).astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    offsets = run_offsets(digits[order])
    return (
        (int(digits[order[start]]), order[start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:])
    )


@dataclass(frozen=True)
class _SuffixSort:
    """Configuration and task callbacks for a distributed suffix sort."""

    shape: WindowShape
    tree: MergeTree
    hot_seeds: np.ndarray
    run_suffixes: int
    passes: int

    def sorted_runs(
        self, batches: Iterator[pa.RecordBatch], share: int
    ) -> Iterator[Pieces]:
        padding = self.shape.length + 8
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            data = np.pad(data, padding)
            offsets = offsets + padding
            buffered_anchors, count = [], 0
            for start in range(padding, offsets[-1], WINDOWS_PER_STEP):
                anchors = sample_anchors(
                    data, offsets, start, self.shape, self.hot_seeds
                )
                buffered_anchors.append(
                    anchors.take(anchors.route % self.passes == share)
                )
                count += len(buffered_anchors[-1].at)
                if (
                    count >= self.run_suffixes
                    or start + WINDOWS_PER_STEP >= offsets[-1]
                ):
                    run = Anchors.joined(buffered_anchors)
                    yield self._pieces(run, data, offsets, batch["doc_id"].to_numpy())
                    buffered_anchors, count = [], 0

    def _pieces(
        self,
        anchors: Anchors,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
    ) -> Pieces:
        doc_idx = np.searchsorted(offsets, anchors.at, "right") - 1
        routes = anchors.route // self.passes % self.tree.nodes
        run = Suffixes(
            padded_rows(data, anchors.at, anchors.after, self.shape.length),
            padded_rows(
                data[::-1], len(data) - anchors.at, anchors.before, self.shape.reach
            ),
            doc_ids[doc_idx],
            anchors.at - offsets[doc_idx],
            routes // self.tree.fan_in,
        )
        for digit, indexes in _group_by_digit(routes, self.tree.fan_in):
            yield digit, encode_run(run.take(indexes).in_order(), [])

    def relay(self, segments: list[bytes], level: int) -> Pieces:
        merged = merge_runs(segments)
        run = decode_run(merged, self.shape)
        fan_in = self.tree.fan_in
        indexes_by_digit = dict(_group_by_digit(run.route, fan_in))
        run = run._replace(route=run.route // fan_in)
        # Partition spans by document to avoid skew from heavily duplicated passages.
        span_digits = merged.spans.doc_id // fan_in ** (level - 1) % fan_in
        for digit in range(fan_in):
            spans = merged.spans.take(span_digits == digit)
            if digit in indexes_by_digit or len(spans.doc_id):
                yield digit, encode_run(
                    run.take(indexes_by_digit.get(digit, np.arange(0))), [spans]
                )

    def finish(self, segments: list[bytes]) -> pa.Table:
        return pa.table(find_repeated_spans(merge_runs(segments), self.shape)._asdict())

    def spans(self, texts: DataFrame, share: int) -> DataFrame:
        """Return the duplicate spans found in the pass with index ``share``. Spans may overlap."""
        sort_fn = partial(self.sorted_runs, share=share)
        schema = "doc_id bigint, start int, stop int"
        return self.tree.run(texts, sort_fn, self.relay, self.finish, schema)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's spans, packed in ``marks`` as ``start << 32 | stop``, and drop their bytes."""
    data, offsets = text_bytes(batch["text"])
    packed_spans = batch["marks"].flatten().to_numpy()
    doc_idx = np.repeat(
        np.arange(len(batch)), batch["marks"].value_lengths().fill_null(0)
    )
    # Leave one unused position after each text so that spans of adjacent texts are not merged.
    shifts = offsets[doc_idx] + doc_idx
    starts, stops = np.sort(shifts + (packed_spans >> 32)), np.sort(
        shifts + (packed_spans & 0xFFFFFFFF)
    )
    is_new_span = np.ones(len(packed_spans), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    doc_idx = doc_idx[is_new_span]
    starts, stops = (
        starts[is_new_span] - doc_idx,
        stops[np.roll(is_new_span, -1)] - doc_idx,
    )

    run_lengths = np.diff(
        np.column_stack((starts, stops)).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    retained_offsets = (
        offsets - offsets_from_counts(stops - starts)[span_offsets]
    ).astype(np.int32)
    endpoints = [
        (positions - offsets[doc_idx]).astype(np.int32) for positions in (starts, stops)
    ]
    buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(
                pa.StructArray.from_arrays(endpoints, ["start", "stop"]), span_offsets
            ),
            "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
        }
    )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _remove_spans(batch[chunk])
        for batch in batches
        for chunk in text_slices(batch["text"])
    )


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 50,
    passes: int = 2,
    run_suffixes: int = 250_000,
    max_fan_in: int = 256,
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a smaller id.

    The original texts are compared as UTF-8, before any removal. Passages repeated only within a
    single document are retained. Returns one row per document with ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` (zero-based byte offsets, ``stop`` exclusive), and the ``kept`` bytes.
    The ``kept`` column is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and texts of any length are processed in chunks. Null and
    duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored. Empty input
    produces no rows.

    :param passes: the number of sequential passes, each sorting a subset of the suffixes. More
        passes scan the texts more often but reduce peak disk usage.
    :param run_suffixes: the approximate number of suffixes a task sorts or merges at once.
    :param max_fan_in: the maximum number of runs per merge; more are merged in multiple rounds.
    """
    spark = documents.sparkSession
    shape = WindowShape(length)
    texts = prepare_texts(documents)
    num_suffixes, hot_seeds = _estimate_suffix_stats(texts, shape, run_suffixes)
    num_merges = max(
        num_suffixes // (passes * run_suffixes), get_shuffle_partitions(spark)
    )
    sorter = _SuffixSort(
        shape, MergeTree.over(num_merges, max_fan_in), hot_seeds, run_suffixes, passes
    )
    staging_folder = resolve_output_folder(spark)
    span_dfs = [
        staging_folder.stage_and_release(sorter.spans(texts, share))
        for share in range(passes)
    ]
    packed_spans_df = (
        reduce(DataFrame.union, span_dfs)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(shiftleft(bigint(start), 32) | stop) AS marks"))
    )
    return texts.join(packed_spans_df.hint("merge"), "doc_id", "left").mapInArrow(
        _remove_spans_in_batches, _REMAINDERS_SCHEMA
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication statistics and a digest of its retained bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )

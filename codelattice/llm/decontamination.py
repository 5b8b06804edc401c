"""Detect benchmark contamination: benchmark items that have leaked into documents.

Each shingle-length window of a document gets a SimHash fingerprint, and a multi-index search
returns all item fingerprints within a Hamming radius. Enough windows of each item are indexed to
guarantee that every leak matches at least one. Each hit is then verified by computing the exact
weighted fraction of the item's shingles in the surrounding text. The benchmark is broadcast in
blocks of bounded size, with one pass over the documents per block.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, lcm

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from codelattice.llm.arrays import to_list_array, text_slices
from codelattice.llm.corpus import (
    read_corpus_table,
    read_documents,
    unique_column_name,
    sanitize_text,
)
from codelattice.llm.simhash import HammingIndex, window_fingerprints
from codelattice.llm.words import SHINGLE_WORDS, Words, plain_words
from codelattice.operators.keyed import prepare_skew_join
from codelattice.session import checkpoint, checkpoint_with_metrics

_STEP_WORDS = 8192
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class LeakSettings:
    """Configuration for benchmark leak detection.

    :param threshold: minimum fraction of an item's shingle weight that one window must contain.
    :param shingle_words: number of consecutive words per shingle.
    :param radius: maximum Hamming distance between 64-bit fingerprints for a candidate match.
        Any radius finds all leaks; a smaller one is faster on large benchmarks.
    :param block_words: number of benchmark words indexed and broadcast per block, which bounds
        task memory. A larger benchmark gives the same result, at the cost of one pass over the
        documents per extra block and a single join with the results of those passes.
    :param slack: extra window length as a fraction of the item length, to allow for inserted words.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    radius: int = 7
    block_words: int = 1_000_000
    slack: float = 0.25


def _shingles(hashes: np.ndarray, size: int) -> list[tuple]:
    words = hashes.view(np.int64).tolist()
    return list(zip(*(words[offset:] for offset in range(size))))


def _candidate_ranges(hits: list[int], margin: int) -> Iterator[tuple[int, int]]:
    """Yield merged (start, stop) word ranges within ``margin`` of the hits, which must be sorted."""
    start = max(hits[0] - margin, 0)
    stop = hits[0] + margin
    for hit in hits:
        if hit - margin > stop:
            yield start, stop
            start = hit - margin
        stop = hit + margin
    yield start, stop


class _BenchmarkItem:
    """The weighted shingles of a benchmark item.

    A shingle shared by ``n`` items has weight ``1 / n``, which down-weights common preambles. A
    repeated shingle counts once per occurrence. Weights are scaled to integers so that rounding
    errors in their sums cannot affect whether a leak is detected.
    """

    def __init__(
        self, words: np.ndarray, item_counts: dict[tuple, int], settings: LeakSettings
    ):
        self.settings = settings
        self.window = len(words) + ceil(settings.slack * len(words))
        self.shingles = _shingles(words, settings.shingle_words)
        self.counts = Counter(self.shingles)
        scale = lcm(*(item_counts.get(shingle, 1) for shingle in self.counts))
        self.weights = {
            shingle: scale // item_counts.get(shingle, 1) for shingle in self.counts
        }
        self.total = sum(map(self.weights.get, self.shingles))

    def anchors(self) -> list[int]:
        """Return positions of the rarest shingles, enough that the rest fall below the threshold."""
        positions = {shingle: pos for pos, shingle in enumerate(self.shingles)}
        anchor_positions = []
        remaining_weight = self.total
        for shingle in sorted(positions, key=self.weights.get, reverse=True):
            anchor_positions.append(positions[shingle])
            remaining_weight -= self.weights[shingle] * self.counts[shingle]
            if remaining_weight / self.total < self.settings.threshold:
                break
        return anchor_positions

    def best_window(
        self, word_hashes: np.ndarray, hits: list[int]
    ) -> tuple[float, int]:
        """Return the similarity and start position of the best-matching window around the hits."""
        size = self.settings.shingle_words
        best_weight = 0
        best_start = 0
        for start, stop in _candidate_ranges(hits, self.window):
            matches = deque()
            missing = dict(self.counts)
            weight = 0
            for pos, shingle in enumerate(
                _shingles(word_hashes[start:stop], size), start
            ):
                if shingle not in missing:
                    continue
                matches.append((pos, shingle))
                missing[shingle] -= 1
                if missing[shingle] >= 0:
                    weight += self.weights[shingle]
                # Evict shingles that have left the window or occur more often than in the item.
                while (
                    matches[0][0] < pos + size - self.window
                    or missing[matches[0][1]] < 0
                ):
                    _, oldest = matches.popleft()
                    missing[oldest] += 1
                    if missing[oldest] > 0:
                        weight -= self.weights[oldest]
                if weight > best_weight:
                    best_weight, best_start = weight, matches[0][0]
            if best_weight == self.total:
                break
        return best_weight / self.total, best_start


class BenchmarkBlock:
    """A block of benchmark items, indexed by their window fingerprints."""

    def __init__(
        self, items: pa.Table, shared_shingles: pa.Table, settings: LeakSettings
    ):
        self.settings = settings
        self.item_ids = items["item_ids"].to_pylist()
        self.items = [
            words.view(np.uint64).copy() for words in items["words"].to_numpy()
        ]
        item_counts = zip(
            shared_shingles["shingle"].to_pylist(), shared_shingles["items"].to_pylist()
        )
        self.holders = {tuple(shingle): count for shingle, count in item_counts}
        fingerprints = [
            next(window_fingerprints(words, [settings.shingle_words]))[
                self._item(i).anchors()
            ]
            for i, words in enumerate(self.items)
        ]
        self.index = HammingIndex(np.concatenate(fingerprints), settings.radius)
        self.origins = np.repeat(
            np.arange(len(fingerprints)), list(map(len, fingerprints))
        )

    def _item(self, item_idx: int) -> _BenchmarkItem:
        return _BenchmarkItem(self.items[item_idx], self.holders, self.settings)

    def _candidates(self, words: Words) -> dict[tuple[int, int], list[int]]:
        """Map (text index, item index) to the sorted positions of windows that match an anchor."""
        candidates = defaultdict(list)
        size = self.settings.shingle_words
        for start in range(0, len(words.hashes), _STEP_WORDS):
            chunk = words.hashes[start : start + _STEP_WORDS + size - 1]
            positions, anchor_idxs = self.index.search(
                next(window_fingerprints(chunk, [size]))
            )
            positions += start
            text_idxs = np.searchsorted(words.bounds, positions, "right") - 1
            hits = np.column_stack(
                (
                    text_idxs,
                    self.origins[anchor_idxs],
                    positions - words.bounds[text_idxs],
                )
            )
            for text_idx, item_idx, pos in hits[
                positions + size <= words.bounds[text_idxs + 1]
            ].tolist():
                candidates[text_idx, item_idx].append(pos)
        return candidates

    def leaks(self, words: Words) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and best match of each text-item pair that meets the threshold."""
        for (text_idx, item_idx), hits in self._candidates(words).items():
            similarity, first_word = self._item(item_idx).best_window(
                words.of_text(text_idx), hits
            )
            if similarity and similarity >= self.settings.threshold:
                yield from (
                    (text_idx, (item_id, similarity, first_word))
                    for item_id in self.item_ids[item_idx]
                )


def _word_hashes(texts: pa.Array) -> pa.Array:
    words = plain_words(texts)
    return to_list_array(words.hashes.view(np.int64), words.bounds)


def _build_benchmark_blocks(
    benchmark: DataFrame, settings: LeakSettings
) -> Iterator[BenchmarkBlock]:
    size = settings.shingle_words
    word_hashes = F.arrow_udf(_word_hashes, "array<bigint>")(sanitize_text())
    items_df, total_size = checkpoint_with_metrics(
        benchmark.where("item_id IS NOT NULL")
        .select(F.col("item_id").cast("bigint"), word_hashes.alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .where(F.size("words") >= size),
        "coalesce(sum(size(words) + size(item_ids)), 0)",
    )
    num_blocks = ceil(total_size / settings.block_words)
    items_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("words"), F.lit(num_blocks))
    )
    shingles = f"transform(sequence(1, size(words) - {size - 1}), at -> slice(words, at, {size}))"
    shared_shingles_df = (
        items_df.selectExpr("block", f"explode(array_distinct({shingles})) AS shingle")
        .groupBy("shingle")
        .agg(F.count("*").alias("items"), F.collect_set("block").alias("blocks"))
        .where("items > 1")
    )
    for block_id in range(num_blocks):
        block_items = items_df.where(F.col("block") == block_id).toArrow()
        if len(block_items):
            shared_shingles = shared_shingles_df.where(
                F.array_contains("blocks", block_id)
            ).toArrow()
            yield BenchmarkBlock(block_items, shared_shingles, settings)


def _detect_leaks(broadcast_block: Broadcast) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        leaks_by_row = [[] for _ in range(len(texts))]
        for batch_slice in text_slices(texts):
            for text_idx, leak in broadcast_block.value.leaks(
                plain_words(texts[batch_slice])
            ):
                leaks_by_row[batch_slice.start + text_idx].append(leak)
        return pa.array(leaks_by_row, _LEAKS_TYPE)

    return F.arrow_udf(search_batch, from_arrow_type(_LEAKS_TYPE))(sanitize_text())


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _find_contaminated_texts(documents: DataFrame, block: BenchmarkBlock) -> DataFrame:
    """Compute ``digest`` and ``leaks`` for texts matching a block, then destroy its broadcast."""
    broadcast_block = documents.sparkSession.sparkContext.broadcast(block)
    try:
        leaks_df = documents.select(
            _text_digest().alias("digest"),
            _detect_leaks(broadcast_block).alias("leaks"),
        )
        return checkpoint(leaks_df.where("size(leaks) > 0").distinct())
    finally:
        broadcast_block.destroy()


def _sort_by_similarity(leaks: Column) -> Column:
    def with_sort_key(leak: Column) -> Column:
        return F.struct((-leak.similarity).alias("rank"), leak.alias("leak"))

    return F.array_distinct(F.sort_array(F.transform(leaks, with_sort_key)).leak)


def with_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    column: str = "leaks",
) -> DataFrame:
    """Add a column of the ``benchmark`` items (``item_id``, ``text``) found anywhere in each text.

    The column is an array of ``item_id``, ``similarity`` and ``first_word`` structs, sorted by
    descending similarity, then by id. ``similarity`` is the fraction of the item's shingle weight
    in the best window, and ``first_word`` is the 0-based position where those shingles start. Ties
    go to the earliest window. Matching ignores case, punctuation and whitespace. Every window that
    meets the threshold is detected, whether it is a full copy, a partial quote or an edited one.

    All rows and their other columns are preserved regardless of id; an existing column with the
    same name is replaced. Null or empty texts have no leaks. Items that have a null id or are
    shorter than a shingle are ignored, and duplicate items count once.
    """
    blocks = _build_benchmark_blocks(benchmark, settings)
    pass_results = []
    block = next(blocks, None)
    if block is None:
        return documents.withColumn(
            column, F.array().cast(from_arrow_type(_LEAKS_TYPE))
        )
    for next_block in blocks:
        pass_results.append(_find_contaminated_texts(documents, block))
        block = next_block
    # Search the last block in the same pass that produces the output rows.
    leaks = _detect_leaks(documents.sparkSession.sparkContext.broadcast(block))
    if not pass_results:
        return documents.withColumn(column, _sort_by_similarity(leaks))
    digest_col, prior_leaks_col = (
        unique_column_name(documents, f"{column.lower()}_{suffix}")
        for suffix in ("of", "found")
    )
    prior_leaks = reduce(DataFrame.union, pass_results).groupBy(
        F.col("digest").alias(digest_col)
    )
    prior_leaks = prepare_skew_join(
        prior_leaks.agg(F.flatten(F.collect_list("leaks")).alias(prior_leaks_col))
    )
    return (
        documents.join(prior_leaks, _text_digest() == F.col(digest_col), "left")
        .withColumn(
            column,
            _sort_by_similarity(
                F.concat(leaks, F.coalesce(prior_leaks_col, F.array()))
            ),
        )
        .drop(digest_col, prior_leaks_col)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, along with its closest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return with_benchmark_leaks(documents, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        *(
            f"get(leaks, 0).{field.name} AS {field.name}"
            for field in _LEAKS_TYPE.value_type
        ),
    )

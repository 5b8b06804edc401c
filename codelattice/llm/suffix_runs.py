"""Front coding, merging and duplicate span detection for sorted suffix runs."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from codelattice.llm.arrays import offsets_from_counts, pack_arrays, unpack_arrays
from codelattice.llm.loser_tree import END_SENTINEL, merge_front_coded
from codelattice.llm.suffix_sampling import WindowShape


class Spans(NamedTuple):
    """Byte ranges to remove from documents."""

    doc_id: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, mask: np.ndarray) -> "Spans":
        """Return the spans selected by a mask."""
        return Spans(*(column[mask] for column in self))

    @staticmethod
    def joined(parts: list["Spans"]) -> "Spans":
        """Concatenate the spans of all parts."""
        return Spans(*map(np.concatenate, zip(*parts)))


class Suffixes(NamedTuple):
    """Suffixes and the bytes their windows cover, stored as rows padded with ``END_SENTINEL``.

    ``ahead`` holds the bytes starting at ``position``; ``behind`` holds the left context, reversed.
    """

    ahead: np.ndarray
    behind: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    route: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the suffixes at the given indices."""
        return Suffixes(*(column.take(indices, axis=0) for column in self))

    def in_order(self) -> "Suffixes":
        """Return the suffixes sorted lexicographically by ``ahead``."""
        return self.take(np.argsort(_as_strings(self.ahead)))


class FrontCoded(NamedTuple):
    """Suffixes in shuffle format: each omits the prefix it shares with the previous suffix."""

    shared: np.ndarray
    tails: np.ndarray
    before: np.ndarray
    behind: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    route: np.ndarray

    @property
    def after(self) -> np.ndarray:
        """The length of each suffix."""
        return (
            self.shared
            + np.diff(np.flatnonzero(self.tails == END_SENTINEL), prepend=-1)
            - 1
        )


class MergedRun(NamedTuple):
    """Merged suffixes, their sort order, longest common prefix (LCP) array and spans found so far."""

    suffixes: FrontCoded
    order: np.ndarray
    shared: np.ndarray
    spans: Spans


_FRONT_CODED_TYPES = (
    np.uint8,
    np.uint8,
    np.uint8,
    np.uint8,
    np.int64,
    np.int32,
    np.uint32,
)
_SPAN_TYPES = (np.int64, np.int32, np.int32)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask whose row ``i`` is true in the first ``lengths[i]`` columns."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_len: int
) -> np.ndarray:
    """Read up to ``max_len`` bytes from each start, padded with at least one ``END_SENTINEL``."""
    padding = np.where(
        np.tri(max_len + 1, max_len + 1, -1, bool), 0, END_SENTINEL
    ).astype(np.uint8)
    return sliding_window_view(data, max_len + 1)[starts] | padding.take(
        lengths, axis=0
    )


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _lengths(rows: np.ndarray) -> np.ndarray:
    return (rows == END_SENTINEL).argmax(axis=1)


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each padded row shares with the previous row."""
    stop_mask = rows == END_SENTINEL
    stop_mask[1:] |= rows[1:] != rows[:-1]
    stop_mask[:1] = True
    return stop_mask.argmax(axis=1)


def _has_earlier_document(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key also occurs in a document with a smaller id."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def encode_run(run: Suffixes, prior_spans: list[Spans]) -> bytes:
    """Front-code sorted suffixes and serialize them together with ``prior_spans``.

    A suffix that also occurs in an earlier document with the same left context is a known duplicate
    and is emitted only as a span. The run therefore stores the suffixes of copied text only once.
    """
    lcp = _common_prefix_lengths(run.ahead)
    lengths = _lengths(run.ahead)
    left_lengths = _lengths(run.behind)
    matches_previous = lcp == lengths
    candidates = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    contexts = _as_strings(np.hstack((run.behind[candidates], run.ahead[candidates])))
    duplicates = candidates[_has_earlier_document(contexts, run.doc_id[candidates])]
    positions = run.position[duplicates]
    spans = Spans(
        run.doc_id[duplicates],
        positions - left_lengths[duplicates],
        positions + lengths[duplicates],
    )
    if len(duplicates):
        keep_indices = np.delete(np.arange(len(lcp)), duplicates)
        run = run.take(keep_indices)
        lengths = lengths[keep_indices]
        left_lengths = left_lengths[keep_indices]
        lcp = np.minimum.reduceat(
            lcp[: keep_indices[-1] + 1], np.concatenate(([0], keep_indices[:-1] + 1))
        )

    width = run.ahead.shape[1]
    tails = run.ahead[_prefix_mask(lengths + 1, width) ^ _prefix_mask(lcp, width)]
    left_context = run.behind[run.behind != END_SENTINEL]
    encoded = FrontCoded(
        lcp, tails, left_lengths, left_context, run.doc_id, run.position, run.route
    )
    columns = (*encoded, *Spans.joined([spans, *prior_spans]))
    return pack_arrays(*map(np.asarray, columns, _FRONT_CODED_TYPES + _SPAN_TYPES))


def merge_runs(encoded_runs: list[bytes]) -> MergedRun:
    """Merge front-coded runs using a loser tree."""
    runs = [
        unpack_arrays(run, _FRONT_CODED_TYPES + _SPAN_TYPES) for run in encoded_runs
    ]
    columns = list(map(np.concatenate, zip(*runs)))
    suffixes = FrontCoded(*columns[: len(_FRONT_CODED_TYPES)])
    merged = merge_front_coded(
        suffixes.shared, suffixes.tails, [len(run[0]) for run in runs]
    )
    return MergedRun(suffixes, *merged, Spans(*columns[len(_FRONT_CODED_TYPES) :]))


def _left_context_rows(
    encoded: FrontCoded, indices: np.ndarray, shape: WindowShape
) -> np.ndarray:
    data = np.pad(encoded.behind, (0, shape.reach + 1))
    return padded_rows(
        data,
        offsets_from_counts(encoded.before)[indices],
        encoded.before[indices],
        shape.reach,
    )


def decode_run(run: MergedRun, shape: WindowShape) -> Suffixes:
    """Decode a merged run into full, sorted suffixes, ready to repartition for the next round."""
    encoded, width = run.suffixes, shape.length + 1
    suffix_rows = np.full((len(run.order), width), END_SENTINEL, np.uint8)
    tail_mask = _prefix_mask(encoded.after + 1, width) ^ _prefix_mask(
        encoded.shared, width
    )
    suffix_rows[tail_mask] = encoded.tails
    indices = np.arange(len(suffix_rows))
    for column in range(shape.length):
        source_indices = np.maximum.accumulate(
            np.where(encoded.shared <= column, indices, 0)
        )
        suffix_rows[:, column] = suffix_rows[source_indices, column]
    left_context = _left_context_rows(encoded, indices, shape)
    return Suffixes(
        suffix_rows, left_context, encoded.doc_id, encoded.position, encoded.route
    ).take(run.order)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def find_repeated_spans(run: MergedRun, shape: WindowShape) -> Spans:
    """Return the span around each suffix covered by windows that also occur in an earlier document.

    Two windows starting ``offset`` bytes before their suffixes are equal if the suffixes share a
    prefix of ``length - offset`` bytes and ``offset`` bytes of left context. Each condition defines
    contiguous groups in a sort order, so a pair of group ids identifies a window.
    """
    has_seed_match = _max_neighbour_lcp(run.shared) >= shape.seed
    indices = run.order[has_seed_match]
    right_lcp = run.shared[has_seed_match]
    doc_ids = run.suffixes.doc_id[indices]

    left_context = _left_context_rows(run.suffixes, indices, shape)
    seed_keys = (
        np.cumsum(right_lcp < shape.seed).astype(">u4").view(np.uint8).reshape(-1, 4)
    )
    left_order = np.argsort(
        _as_strings(np.hstack((seed_keys, left_context))), kind="stable"
    )
    left_lcp = _common_prefix_lengths(left_context[left_order])
    left_rank = np.argsort(left_order)

    min_offsets = shape.length - _max_neighbour_lcp(right_lcp)
    max_offsets = _max_neighbour_lcp(left_lcp)[left_rank]
    left_extent, right_extent = np.zeros((2, len(indices)), np.int32)
    for offset in range(shape.reach + 1):
        candidates = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        right_groups = np.cumsum(right_lcp < shape.length - offset)[candidates]
        left_groups = np.cumsum(left_lcp < offset)[left_rank[candidates]]
        duplicates = candidates[
            _has_earlier_document(right_groups << 32 | left_groups, doc_ids[candidates])
        ]
        left_extent[duplicates] = offset
        right_extent[duplicates] = np.maximum(
            right_extent[duplicates], shape.length - offset
        )

    matched = right_extent > 0
    pos = run.suffixes.position[indices[matched]]
    return Spans.joined(
        [
            Spans(
                doc_ids[matched],
                pos - left_extent[matched],
                pos + right_extent[matched],
            ),
            run.spans,
        ]
    )

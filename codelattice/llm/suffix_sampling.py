"""Sample a subset of suffixes that is sufficient to find every duplicate byte window.

A window is any ``length`` consecutive bytes of a document. Its anchor (minimizer) is the position in
its first three fifths that minimizes a hash of the following bytes. This depends only on the window's
content, so equal windows have their anchors at the same offset. Adjacent windows usually share an
anchor, so the suffix starting there, plus a few bytes of left context, represents all of them.
(Schleimer, Wilkerson and Aiken, "Winnowing".)
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from codelattice.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    run_offsets,
)

# Batch size for anchor selection; positions within a batch must fit in 16 bits.
WINDOWS_PER_STEP = 60_000


@dataclass(frozen=True)
class WindowShape:
    """The window length and the dimensions derived from it."""

    length: int

    def __post_init__(self):
        if not 3 <= self.length <= 250:
            raise ValueError("the length of a repeat must be from 3 to 250 bytes")

    @property
    def seed(self) -> int:
        """The seed length: the minimum number of bytes from the anchor to the end of a window."""
        return 2 * self.length // 5

    @property
    def reach(self) -> int:
        """The maximum number of bytes in a window before its anchor."""
        return self.length - self.seed


class Anchors(NamedTuple):
    """Anchor positions, the left and right extents of their windows, and a partitioning hash."""

    at: np.ndarray
    before: np.ndarray
    after: np.ndarray
    route: np.ndarray

    def take(self, indexer: np.ndarray) -> "Anchors":
        """Return the anchors selected by an index array or a boolean mask."""
        return Anchors(*(column[indexer] for column in self))

    @staticmethod
    def joined(parts: list["Anchors"]) -> "Anchors":
        """Concatenate the anchors of all parts."""
        return Anchors(*map(np.concatenate, zip(*parts)))


def hash_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position. The seven bytes after them must be readable."""
    chunks = sliding_uint64_view(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes
            + (chunks[positions + offset] & LOW_BYTE_MASKS[min(length - offset, 8)])
        )
    return hashes


def _select_window_anchors(
    data: np.ndarray, num_windows: int, shape: WindowShape
) -> np.ndarray:
    hashes = (
        sliding_uint64_view(data)[: num_windows + shape.reach]
        & LOW_BYTE_MASKS[min(shape.seed, 8)]
    )
    hashes *= GOLDEN_GAMMA
    # Pack the position into the low bits so that hash ties resolve to the leftmost position.
    min_keys = hashes.view("<u4")[1::2] & np.uint32(0xFFFF0000)
    min_keys |= np.arange(len(min_keys), dtype=np.uint32)
    width = 1
    while width <= shape.reach:
        step = min(width, shape.reach + 1 - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return min_keys.astype(np.uint16)


def sample_anchors(
    data: np.ndarray,
    doc_offsets: np.ndarray,
    start: int,
    shape: WindowShape,
    hot_seeds: np.ndarray,
) -> Anchors:
    """Return the anchors of the next ``WINDOWS_PER_STEP`` windows in a padded buffer of concatenated texts.

    Anchors are partitioned by their seed, the bytes common to all their windows. Seeds in the sorted
    hash array ``hot_seeds`` would skew the merge, so each of their windows gets its own anchor
    and is partitioned by a hash of the full window.
    """
    window_anchors = _select_window_anchors(
        data[start:], min(WINDOWS_PER_STEP, doc_offsets[-1] - start), shape
    )
    run_bounds = run_offsets(window_anchors)
    pos = window_anchors[run_bounds[:-1]].astype(np.int64) + start
    doc_indices = np.searchsorted(doc_offsets[:-1], pos, "right") - 1
    first = np.maximum(run_bounds[:-1] + start, doc_offsets[doc_indices])
    last = np.minimum(
        run_bounds[1:] - 1 + start, doc_offsets[doc_indices + 1] - shape.length
    )
    pos, first, last = (column[first <= last] for column in (pos, first, last))
    anchors = Anchors(
        pos, pos - first, last + shape.length - pos, hash_at(data, pos, shape.seed)
    )
    if not len(hot_seeds):
        return anchors

    is_hot = (
        hot_seeds.take(np.searchsorted(hot_seeds, anchors.route), mode="clip")
        == anchors.route
    )
    starts = concat_ranges(first[is_hot], (last - first + 1)[is_hot])
    extents = np.zeros_like(starts), np.full_like(starts, shape.length)
    hot_anchors = Anchors(starts, *extents, hash_at(data, starts, shape.length))
    return Anchors.joined([anchors.take(~is_hot), hot_anchors])

"""SimHash fingerprints of sliding word windows, and near-neighbor search by Hamming distance."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from codelattice.llm.arrays import offsets_from_counts, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the 64-bit fingerprints of all sliding word windows, one array per window size.

    A bit is set if it is set in more than half of the word hashes, so windows with mostly the
    same words differ in few bits. (Charikar, "Similarity estimation techniques from rounding
    algorithms".) A window's bit counts are computed as the difference of two prefix sums.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes, default=0))
    bits = np.zeros((len(hashes) + 1, 64), counter_dtype)
    bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    # Sum several counters packed into one uint64. Overflows cancel when prefix sums are subtracted.
    prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
    for size in window_sizes:
        bit_counts = (
            prefix_sums[size:] - prefix_sums[: max(len(prefix_sums) - size, 0)]
        ).view(counter_dtype)
        yield np.packbits(bit_counts > size // 2).view(np.uint64)


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Convert each fingerprint's blocks to keys into a lookup table shared by all blocks."""
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
    return (blocks.T + (np.arange(_BLOCKS)[:, None] << _BLOCK_BITS)).ravel()


class HammingIndex:
    """Index for finding all fingerprints within a Hamming radius of a query without a full scan.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each fingerprint is indexed under every key within that distance of any of
    its blocks, so a query needs only four lookups. (Norouzi, Punjani and Fleet, "Fast search in
    Hamming space with multi-index hashing".)
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = [
            sum(1 << bit for bit in bits)
            for count in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), count)
        ]
        keys = (_block_keys(fingerprints) ^ np.array(flip_masks)[:, None]).ravel()
        counts = np.bincount(keys, minlength=_BLOCKS << _BLOCK_BITS)
        self.fingerprints = fingerprints
        self.radius = radius
        self.entries = (np.argsort(keys) % len(fingerprints)).astype(np.int32)
        self.bounds = offsets_from_counts(counts).astype(np.int32)
        self.occupied = counts > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indexes of all pairs within the radius."""
        keys = _block_keys(queries)
        hit_idx = np.flatnonzero(self.occupied.take(keys))
        keys = keys.take(hit_idx)
        starts = self.bounds.take(keys)
        counts = self.bounds.take(keys + 1) - starts
        query_idx = np.repeat(hit_idx % len(queries), counts)
        stored_idx = self.entries.take(concat_ranges(starts, counts))
        is_match = (
            np.bitwise_count(
                queries.take(query_idx) ^ self.fingerprints.take(stored_idx)
            )
            <= self.radius
        )
        pairs = np.unique(
            query_idx[is_match] * len(self.fingerprints) + stored_idx[is_match]
        )
        return np.divmod(pairs, len(self.fingerprints))

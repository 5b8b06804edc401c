"""K-way merge of front-coded string runs using a loser tree, without decoding them.

Each tree entry has an offset-value code: the length of its longest common prefix (LCP) with the
string it last lost to, and the first byte after that prefix. Unequal codes decide a comparison
without reading the strings. With equal codes the comparison resumes after the known prefix, so no
prefix byte is compared twice, and the bytes omitted by front coding are never needed. (Bingmann,
Eberle and Sanders, "Engineering parallel string sorting"; Conner, "Offset-value coding".)
"""

from collections.abc import Sequence

import numpy as np

from codelattice.llm.arrays import offsets_from_counts, concat_ranges

# String terminator. Sorts after all other bytes and never occurs in UTF-8.
END_SENTINEL = 0xFF

# Higher codes sort first. The low byte is END_SENTINEL minus the next byte, so 0 is end of string.
_BEFORE_ALL, _AFTER_ALL = 1 << 20, -256


def merge_front_coded(
    lcp_lengths: np.ndarray, suffixes: np.ndarray, run_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs of front-coded strings.

    ``lcp_lengths[i]`` is the exact LCP length of string ``i`` and its predecessor in the same run.
    ``suffixes`` holds each string's remaining bytes in order, terminated by ``END_SENTINEL``.
    Returns the string indices in sorted order and each one's LCP length with its new predecessor.
    """
    num_leaves = 1 << (len(run_sizes) - 1).bit_length()
    sizes = np.pad(run_sizes, (0, num_leaves - len(run_sizes)))
    # Pad each run with two sentinels: one that sorts before all strings and one that sorts after.
    run_offsets = offsets_from_counts(sizes + 2)
    slots = concat_ranges(run_offsets[:-1] + 1, sizes)
    suffix_starts = np.concatenate(([0], np.flatnonzero(suffixes == END_SENTINEL) + 1))[
        :-1
    ]
    codes = np.full(run_offsets[-1], _AFTER_ALL)
    codes[run_offsets[:-1]] = _BEFORE_ALL
    codes[slots] = (
        lcp_lengths.astype(np.int64) << 8 | END_SENTINEL - suffixes[suffix_starts]
    )
    base_offsets, indices = np.zeros((2, run_offsets[-1]), np.int64)
    base_offsets[slots], indices[slots] = suffix_starts - lcp_lengths, np.arange(
        len(slots)
    )

    paths, losers = [], [0] * num_leaves
    for leaf in reversed(range(num_leaves)):
        path = tuple(
            (num_leaves + leaf) >> height
            for height in range(1, num_leaves.bit_length())
        )
        paths += [path] * int(sizes[leaf] + 2)
        if leaf:
            # Store the leading sentinel at the lowest ancestor with this leaf in its right subtree.
            losers[path[(leaf & -leaf).bit_length() - 1]] = int(run_offsets[leaf])
    paths.reverse()

    winners, winner_codes = _run_tournament(
        suffixes.tobytes(), base_offsets.data, codes.data, paths, losers
    )
    return (
        indices[winners[num_leaves:]],
        np.array(winner_codes[num_leaves:], np.int64) >> 8,
    )


def _run_tournament(
    suffixes: bytes,
    base_offsets: Sequence[int],
    codes: Sequence[int],
    paths: list[tuple],
    losers: list,
) -> tuple[list[int], list[int]]:
    """Repeatedly pop the winner and replay its leaf-to-root path with the next entry in its run."""
    loser_codes = [_BEFORE_ALL] * len(losers)
    winners, winner_codes = [], []
    slot, code = 0, _BEFORE_ALL
    while code != _AFTER_ALL:
        winners.append(slot)
        winner_codes.append(code)
        slot += 1
        code = codes[slot]
        for node in paths[slot]:
            other_code = loser_codes[node]
            if other_code < code:
                continue
            if other_code > code:
                loser_codes[node], code = code, other_code
                losers[node], slot = slot, losers[node]
            elif code & 255:
                base = base_offsets[slot]
                other_base = base_offsets[losers[node]]
                lcp = (code >> 8) + 1
                while (
                    (byte := suffixes[base + lcp])
                    == (other_byte := suffixes[other_base + lcp])
                    != END_SENTINEL
                ):
                    lcp += 1
                if byte > other_byte:
                    losers[node], slot, other_byte = slot, losers[node], byte
                loser_codes[node] = lcp * 256 + END_SENTINEL - other_byte
    return winners, winner_codes

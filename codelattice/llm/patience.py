"""Align two sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

type Match = tuple[int, int]


def longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Find the longest subsequence of matches with increasing second indexes by patience sorting."""
    tails, chains = [], []
    for match in matches:
        pile = bisect_left(tails, match[1])
        chain = match, chains[pile - 1] if pile else None
        tails[pile : pile + 1], chains[pile : pile + 1] = [match[1]], [chain]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        longest.append(match)
    return longest[::-1]


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the longest increasing chain of matches among items unique in both sequences.

    If there are no such items, fall back to the first occurrence of the rarest common item.
    """
    left_counts = Counter(left)
    right_counts = Counter(right)
    right_indexes = {
        item: index
        for index, item in enumerate(right)
        if left_counts[item] == 1 == right_counts[item]
    }
    if unique_matches := [
        (index, right_indexes[item])
        for index, item in enumerate(left)
        if item in right_indexes
    ]:
        return longest_increasing_subsequence(unique_matches)
    common = [item for item in left_counts if item in right_counts]
    if not common:
        return []
    rarest = min(common, key=lambda item: left_counts[item] + right_counts[item])
    return [(left.index(rarest), right.index(rarest))]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, in increasing order in both sequences.

    Anchors split the sequences into gaps. Within a gap, equal items adjacent to an anchor are
    matched first and the rest is aligned in the same way, since items that repeat overall may be
    unique within the gap.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_stop, right_start, right_stop = gaps.pop()
        while (
            0 < left_start < left_stop
            and right_start < right_stop
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start, right_start = left_start + 1, right_start + 1
        while (
            left_start < left_stop < len(left)
            and right_start < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))
        if left_start == left_stop or right_start == right_stop:
            continue
        gap_anchors = _find_anchors(
            left[left_start:left_stop], right[right_start:right_stop]
        )
        anchors = [
            (left_start + left_idx, right_start + right_idx)
            for left_idx, right_idx in gap_anchors
        ]
        for left_idx, right_idx in anchors:
            gaps.append((left_start, left_idx, right_start, right_idx))
            left_start, right_start = left_idx + 1, right_idx + 1
        if anchors:
            gaps.append((left_start, left_stop, right_start, right_stop))
        matches += anchors
    return sorted(matches)

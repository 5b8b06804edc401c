"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from math import ceil


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(b" ".join(words[start : start + size]) for start in starts)


def find_jaccard_pairs(
    sets: dict[int, frozenset], threshold_pct: int = 75
) -> dict[tuple, tuple]:
    """Return the intersection and union sizes of each ID pair that meets the Jaccard threshold."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(
        tuple(ids) for ids in inverted_index.values() if len(ids) > 1
    ).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), count))
    sizes = {
        (a, b): (n, len(sets[a]) + len(sets[b]) - n) for (a, b), n in overlaps.items()
    }
    return {
        pair: (n, union)
        for pair, (n, union) in sizes.items()
        if 100 * n >= threshold_pct * union
    }


def find_jaccard_components(
    texts: dict[int, str | None], threshold_pct: int = 75, size: int = 5
) -> list[dict]:
    sets = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    edges = find_jaccard_pairs(sets, threshold_pct)
    labels = {doc_id: doc_id for doc_id in sets}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        {"doc_id": i, "n_shingles": len(sets[i]), "component_id": labels[i]}
        for i in sets
    ]


def compute_containment_scores(
    texts: dict[int, str], items: dict[int, str]
) -> dict[tuple, float]:
    """Score text-item pairs by max weighted containment over windows 25% longer than the item."""

    def get_shingles(text):
        words = text.split()
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    def sum_weights(counts):
        return sum(
            Fraction(count, item_freq[shingle]) for shingle, count in counts.items()
        )

    item_freq = Counter(
        shingle for item in items.values() for shingle in set(get_shingles(item))
    )
    scores = {}
    for item_id, item in items.items():
        item_shingles, window_size = (
            Counter(get_shingles(item)),
            ceil(1.25 * len(item.split())) - 4,
        )
        for doc_id, text in texts.items():
            doc_shingles = get_shingles(text)
            if item_shingles.keys() & doc_shingles:
                windows = (
                    Counter(doc_shingles[start : start + window_size])
                    for start in range(len(doc_shingles))
                )
                max_weight = max(
                    sum_weights(item_shingles & window) for window in windows
                )
                scores[doc_id, item_id] = float(max_weight / sum_weights(item_shingles))
    return scores


def remove_repeated_spans(texts: dict[int, str | None], length: int = 50) -> list[dict]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [
            {"start": m.start(), "stop": m.end()}
            for m in re.finditer(b"\1+", duplicate_mask)
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            {"doc_id": doc_id, "n_bytes": len(data), "spans": spans, "kept": deduped}
        )
    return rows


def conversation_digests(rows: list[dict]) -> list[dict]:
    conversations = defaultdict(list)
    for row in rows:
        sort_key = row["turn"] is None, row["turn"] or 0
        conversations[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    digests = []
    for conv_id, unsorted_turns in conversations.items():
        turns = [(role, text) for _, role, text in sorted(unsorted_turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(
                    "".join(f"{role}\n{text}\n" for role, text in turns)
                ),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text),
                "n_messages": len(list(groupby(role for role, _ in turns))),
            }
        )
    return digests

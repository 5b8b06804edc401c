"""Tests for SimHash, Hamming search and benchmark leak detection against brute-force results."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from codelattice.llm.decontamination import (
    LeakSettings,
    benchmark_leaks,
    with_benchmark_leaks,
)
from codelattice.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.brute_force import compute_containment_scores, shingle_set
from tests.llm.support import (
    sort_by_id,
    apply_random_edits,
    generate_text,
    make_dataframe,
    collect_sorted_tuples,
    with_extra_columns,
)
from tests.support.tables import collect, read_rows

ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


@pytest.mark.parametrize("sizes", [[1, 6, 255], [7, 300, 900]])
def test_fingerprint_is_bitwise_majority_vote(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 800, np.uint64)
    hashes[100:500] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes)):
        votes = (bits[start : start + size].sum(axis=0) for start in range(801 - size))
        expected = [
            sum(1 << bit for bit in range(64) if 2 * counts[bit] > size)
            for counts in votes
        ]
        assert actual.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(100)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(2_000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_flags_contaminated_documents_in_sample_corpus(spark, corpus, texts):
    items = {row["item_id"]: row["text"] for row in read_rows(corpus, "benchmark")}
    rows = sort_by_id(benchmark_leaks(spark, corpus))
    assert [row["doc_id"] for row in rows] == sorted(texts)
    assert any(row["contaminated"] for row in rows)
    for row in rows:
        text = texts[row["doc_id"]]
        if any(item in text for item in items.values()):
            assert row["contaminated"] and row["similarity"] == 1
        elif row["contaminated"]:
            assert shingle_set(items[row["item_id"]]) & shingle_set(text)


def test_detects_all_edited_copies_above_threshold_regardless_of_block_size(spark):
    rng = Random(9)
    items = {
        item_id: generate_text(rng, rng.randrange(20, 120)) for item_id in range(150)
    }
    documents, similarities = [], {}
    for item_id, item in items.items():
        words = item.split()
        words[rng.randrange(len(words))] = "changed"
        original_shingles = shingle_set(item)
        edited_shingles = shingle_set(" ".join(words))
        similarities[item_id] = len(original_shingles & edited_shingles) / len(
            original_shingles
        )
        documents.append(
            (
                item_id,
                " ".join([generate_text(rng, 40), *words, generate_text(rng, 40)]),
            )
        )

    def detect_leaks(**settings):
        input_dfs = make_dataframe(spark, documents), make_dataframe(
            spark, items.items(), ITEM_SCHEMA
        )
        rows = collect(with_benchmark_leaks(*input_dfs, LeakSettings(**settings)))
        return {
            leak["item_id"]: leak["similarity"] for row in rows for leak in row["leaks"]
        }

    leaks = detect_leaks()
    expected = {i: score for i, score in similarities.items() if score >= 0.75}
    assert leaks == expected
    assert detect_leaks(block_words=3_000) == leaks


def test_detects_copies_with_replaced_prefix_or_suffix(spark):
    # The benchmark items and their edited copies are synthetic.
    rng = Random(13)
    items = list(
        enumerate(generate_text(rng, size) for size in (16, 20, 24, 32, 40, 48, 56) * 5)
    )
    documents = []
    for item_id, item in items:
        words = item.split()
        trim_count = len(words) // 10
        for excerpt in words[trim_count:], words[:-trim_count]:
            documents.append(
                (
                    item_id,
                    " ".join(
                        [generate_text(rng, 30), *excerpt, generate_text(rng, 30)]
                    ),
                )
            )
    result_df = with_benchmark_leaks(
        make_dataframe(spark, documents), make_dataframe(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "leaks.item_id") == [
        (i, [i]) for i, _ in documents
    ]


def test_detects_partial_quotes_and_edited_short_items(spark):
    # The benchmark items and their edited copies are synthetic.
    rng = Random(14)
    long_item = generate_text(rng, 59).split()
    short_item = generate_text(rng, 24).split()
    quotes = [
        long_item[5:53],
        [*short_item[:12], "changed", *short_item[13:]],
        [*long_item[:20], "changed", *long_item[21:40], "changed", *long_item[41:]],
        [*long_item[:30], *["inserted"] * 15, *long_item[30:]],
        [*long_item[:30], *["inserted"] * 60, *long_item[30:]],
        long_item[:45],
    ]
    texts = [
        " ".join([generate_text(rng, 40), *quote, generate_text(rng, 40)])
        for quote in quotes
    ]
    items_df = make_dataframe(
        spark, enumerate(map(" ".join, (long_item, short_item))), ITEM_SCHEMA
    )
    result_rows = sort_by_id(
        with_benchmark_leaks(make_dataframe(spark, enumerate(texts)), items_df)
    )
    assert [[tuple(leak.values()) for leak in row["leaks"]] for row in result_rows] == [
        [(0, 44 / 55, 40)],
        [(1, 15 / 20, 40)],
        [(0, 45 / 55, 40)],
        [(0, 51 / 55, 40)],
        [],
        [],
    ]


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_leaks_match_brute_force_window_search(spark, threshold):
    # The benchmark items and their edited copies are synthetic.
    rng = Random(15)
    preamble = generate_text(rng, 20)
    phrase = generate_text(rng, 6)
    prefixes = ["", preamble, f"{phrase} {phrase} {phrase}"] * 8
    items = dict(
        enumerate(
            f"{prefix} {generate_text(rng, rng.randrange(5, 50))}"
            for prefix in prefixes
        )
    )
    copies = [
        apply_random_edits(rng, item, num_edits)
        for item in items.values()
        for num_edits in range(5)
    ]
    texts = {
        doc_id: f"{copy} {generate_text(rng, rng.randrange(90))} {rng.choice(copies)}"
        for doc_id, copy in enumerate(copies)
    }
    input_dfs = make_dataframe(spark, texts.items()), make_dataframe(
        spark, items.items(), ITEM_SCHEMA
    )
    actual = {
        (row["doc_id"], leak["item_id"]): leak["similarity"]
        for row in collect(with_benchmark_leaks(*input_dfs, LeakSettings(threshold)))
        for leak in row["leaks"]
    }
    containment_scores = compute_containment_scores(texts, items)
    assert actual == {
        pair: score for pair, score in containment_scores.items() if score >= threshold
    }


def test_shared_preamble_is_not_flagged_as_leak(spark):
    rng = Random(10)
    preamble = generate_text(rng, 100)
    items = [(item_id, f"{preamble} {generate_text(rng, 6)}") for item_id in range(40)]
    documents = [(1, f"{preamble} {generate_text(rng, 6)}"), (2, items[7][1])]
    result_rows = sort_by_id(
        with_benchmark_leaks(
            make_dataframe(spark, documents), make_dataframe(spark, items, ITEM_SCHEMA)
        )
    )
    assert [[leak["item_id"] for leak in row["leaks"]] for row in result_rows] == [
        [],
        [7],
    ]


def test_handles_edge_case_rows(spark):
    item = "Which planet is closest to the sun, and why?"
    filler = generate_text(Random(11), 98_300)
    items = [(2, item), (1, item), (1, item), (3, None), (4, ""), (5, "and why")]
    items.append((None, filler[:99]))
    rows = [
        (1, None),
        (2, ""),
        (3, item[:23]),
        (4, item[23:]),
        (5, f"{filler} {item} {item}"),
    ]
    rows += [(None, "WHICH planet\nis closest to the “sun” and why")] * 2
    documents_df = with_extra_columns(
        make_dataframe(spark, rows, partitions=1).orderBy("doc_id"), "leaks words"
    )
    result_df = with_benchmark_leaks(
        documents_df,
        with_extra_columns(make_dataframe(spark, items, ITEM_SCHEMA), "words block"),
    )
    assert result_df.columns == documents_df.columns
    assert collect_sorted_tuples(
        result_df, "doc_id", "leaks.item_id", "leaks.first_word"
    ) == [
        *[(None, [1, 2], [0, 0])] * 2,
        *[(doc_id, [], []) for doc_id in (1, 2, 3, 4)],
        (5, [1, 2], [98_300, 98_300]),
    ]


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert with_benchmark_leaks(
        make_dataframe(spark, []), make_dataframe(spark, rows, ITEM_SCHEMA)
    ).isEmpty()
    assert (
        with_benchmark_leaks(
            make_dataframe(spark, rows), make_dataframe(spark, [], ITEM_SCHEMA)
        )
        .first()
        .leaks
        == []
    )


def test_merges_leaks_across_blocks_for_each_duplicate_document(spark):
    rng = Random(12)
    items = [(item_id, generate_text(rng, 30)) for item_id in range(12)]
    combined_text = " ".join(text for _, text in reversed(items))
    rows = [
        (1, combined_text),
        (1, combined_text),
        (None, combined_text),
        (2, None),
        (3, items[5][1]),
    ]
    documents_df = with_extra_columns(
        make_dataframe(spark, rows), "leaks digest leaks_of leaks_found"
    )
    input_dfs = documents_df, make_dataframe(spark, items, ITEM_SCHEMA)
    result_df = with_benchmark_leaks(*input_dfs, LeakSettings(block_words=130))
    assert result_df.columns == documents_df.columns
    assert collect_sorted_tuples(result_df, "doc_id", "leaks.item_id") == [
        *[(doc_id, list(range(12))) for doc_id in (None, 1, 1)],
        (2, []),
        (3, [5]),
    ]
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        with_benchmark_leaks(*input_dfs)
    )

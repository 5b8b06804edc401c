"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from codelattice.llm.jaccard_join import (
    JoinSettings,
    choose_min_prefix_matches,
    near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.brute_force import (
    find_jaccard_components,
    find_jaccard_pairs,
    shingle_set,
)
from tests.llm.support import (
    sort_by_id,
    apply_random_edits,
    generate_text,
    make_dataframe,
    collect_sorted_tuples,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def tangle():
    """Build a corpus with a large cluster and outliers, an edit chain, hot shingles and short texts."""
    rng = Random(5)
    base_text = generate_text(rng, 90)
    shared_line = generate_text(rng, 14)
    texts = [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(150)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        f"{shared_line} {generate_text(rng, rng.randrange(5))}" for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(120)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_corpus_near_duplicates_match_brute_force(spark, corpus, texts):
    assert sort_by_id(near_duplicates(spark, corpus)) == sort_by_id(
        find_jaccard_components(texts)
    )


@pytest.mark.parametrize(("percent", "words"), [(75, 5), (90, 2)])
def test_groups_match_brute_force_with_small_tiles_and_batches(
    spark, tangle, percent, words
):
    settings = JoinSettings(percent / 100, words, tile_sets=8, batch_bytes=4_000)
    groups_df = find_similar_groups(make_dataframe(spark, tangle.items()), settings)
    assert sort_by_id(groups_df) == sort_by_id(
        find_jaccard_components(tangle, percent, words)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tangle):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in tangle.items()}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    expected_pairs = find_jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}
    )
    result = find_similar_pairs(
        make_dataframe(spark, tangle.items()), JoinSettings(tile_sets=16)
    )
    assert sorted(result.links.collect()) == sorted(
        pair + sizes for pair, sizes in expected_pairs.items()
    )
    expected_members = [
        (i, len(shingles), canonical_ids[shingles] if shingles else i)
        for i, shingles in shingle_sets.items()
    ]
    assert collect_sorted_tuples(result.members) == sorted(expected_members)


def test_handles_edge_case_rows(spark):
    rng = Random(6)
    long_text = generate_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\tWORDS"),
        (5, "two words"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(8, "a b c d e f g"), (9, "a b c d e f g h"), (10, "i a b c d e f g j")]
    rows += [
        (11, long_text),
        (12, apply_random_edits(rng, long_text, 50)),
        (5, "two words"),
        (None, "two words"),
    ]
    groups_df = find_similar_groups(
        with_extra_columns(
            make_dataframe(spark, rows), "size tokens group component_id"
        )
    )
    assert collect_sorted_tuples(groups_df)[:10] == [
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
        *[(8, 3, 8), (9, 4, 8), (10, 5, 10)],
    ]
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id")[10:] == [
        (11, 11),
        (12, 11),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_tuples(find_similar_groups(make_dataframe(spark, rows))) == [
        (1, 0, 1)
    ] * len(rows)


def test_prefix_extends_over_rare_tokens_and_stops_before_frequent_token():
    def get_min_matches(num_rare):
        return choose_min_prefix_matches(
            np.array([2] * num_rare + [10**6] * (400 - num_rare)), 400, 300, 8
        )

    assert [get_min_matches(num_rare) for num_rare in (101, 104, 400)] == [1, 4, 8]

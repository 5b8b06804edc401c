"""Tests for patience alignment and license notice detection on synthetic texts."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codelattice.llm.license_templates import Template, standard_templates
from codelattice.llm.licenses import document_licenses, with_license_notices
from codelattice.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    sort_by_id,
    apply_random_edits,
    generate_text,
    make_dataframe,
    collect_sorted_tuples,
    with_extra_columns,
)

MIT = next(
    template.text for template in standard_templates() if template.license == "MIT"
)


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None)
@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_pairs_equal_items_in_order_with_no_matches_in_gaps(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (i, j), (k, m) in pairwise([(-1, -1), *matches, (len(left), len(right))]):
        assert i < k and j < m and not set(left[i + 1 : k]) & set(right[j + 1 : m])
    assert len(align(left, left)) == len(left)


def test_alignment_prefers_unique_tokens_over_longer_repeated_run():
    assert align("aaaXY", "XYaaa") == [(3, 0), (4, 1)]


def test_detects_licenses_in_sample_corpus(spark, corpus, texts):
    notices_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, notice in notices_by_license.items() if notice in text
            ),
        )
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_tuples(document_licenses(spark, corpus), "doc_id", "licenses")
        == expected
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    rng, templates = Random(12), standard_templates()
    rows = [
        (doc_id, f"{generate_text(rng, 7)} {t.text} {generate_text(rng, 7)}")
        for doc_id, t in enumerate(templates)
    ]
    result_df = with_license_notices(make_dataframe(spark, rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "notices.license", "notices.coverage", "notices.first_word"
    ) == [
        (doc_id, [template.license], [1.0], [7])
        for doc_id, template in enumerate(templates)
    ]


def test_coverage_decreases_with_edits_and_depends_on_word_order(spark):
    rng = Random(13)
    shuffled = " ".join(rng.sample(MIT.split(), len(MIT.split())))
    texts = [
        apply_random_edits(rng, MIT, 9),
        MIT[:300],
        shuffled,
        "Released under the Foo License.",
    ]
    near_match, *non_matches = sort_by_id(
        with_license_notices(make_dataframe(spark, enumerate(texts)))
    )
    assert [notice["coverage"] for notice in near_match["notices"]] == [
        pytest.approx(0.94, abs=0.055)
    ]
    assert not any(row["notices"] for row in non_matches)


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{MIT} {MIT.upper()} {generate_text(Random(14), 200_000)} all RIGHTS\nreserved"
    )
    rows = [(1, None), (2, ""), (3, long_text), (None, MIT), (None, MIT)]
    result_df = with_license_notices(
        with_extra_columns(make_dataframe(spark, rows), "notices license")
    )
    assert collect_sorted_tuples(result_df, "doc_id", "notices.category") == [
        *[(None, ["permissive"])] * 2,
        *[(1, []), (2, []), (3, ["permissive", "permissive", "proprietary"])],
    ]
    assert with_license_notices(make_dataframe(spark, [])).isEmpty()
    for templates in ([], [Template("empty", "permissive", "", "")]):
        assert (
            with_license_notices(make_dataframe(spark, [(1, MIT)]), templates)
            .first()
            .notices
            == []
        )

"""Tests that word and shingle hashes match string tokenization and packed arrays round-trip."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from codelattice.llm.arrays import pack_arrays, text_slices, unpack_arrays
from codelattice.llm.words import plain_words, shingle_hashes, spaced_words
from tests.llm.brute_force import shingle_set

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "\xa0",
    "’",
    ",",
    "abcdefgh",
    "漢",
    "1",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    reference_tokenizers = {
        spaced_words: lambda text: text.encode().lower().split(),
        plain_words: lambda text: re.findall(r"[^\W_]+", text.lower()),
    }
    for hash_words, tokenize in reference_tokenizers.items():
        words = hash_words(pa.array(["cut off", *texts])[1:])
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert_one_to_one(
            [word for text in texts for word in tokenize(text)], words.hashes.tolist()
        )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashes, offsets = shingle_hashes(
        spaced_words(pa.array(texts, pa.string())), shingle_size
    )
    hashed_sets = [
        set(hashes[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]
    reference_sets = [shingle_set(text, shingle_size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_slices_cover_batch_and_isolate_oversized_text():
    texts = pa.array(["ab", "", "c", "long text", "d"])
    chunks = [
        texts[text_slice].to_pylist() for text_slice in text_slices(texts, max_bytes=3)
    ]
    assert chunks == [["ab", "", "c"], ["long text"], ["d"]]


def test_packed_arrays_round_trip():
    arrays = (
        np.array([-1, 2**62]),
        np.array([], np.int32),
        np.arange(300).astype(np.uint8)[::2],
    )
    restored = unpack_arrays(pack_arrays(*arrays), [array.dtype for array in arrays])
    assert [array.tolist() for array in restored] == [
        array.tolist() for array in arrays
    ]

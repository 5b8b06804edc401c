"""Vectorized tokenization of text batches into word hashes, without allocating per-word strings."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codelattice.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    offsets_from_counts,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    text_bytes,
)

SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"
SHINGLE_WORDS = 5

_LOWER_AND_SPACE = bytes.maketrans(
    (string.ascii_uppercase + WHITE_SPACE).encode(),
    (string.ascii_lowercase + " " * len(WHITE_SPACE)).encode(),
)
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
)
# Non-ASCII punctuation, as inclusive ranges of the first two UTF-8 bytes plus the encoded length.
# Covers Latin-1 punctuation, general punctuation, and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((0xC280, 0xC2BF, 2), (0xE280, 0xE281, 3), (0xE380, 0xE380, 3))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` span ``bounds[i]:bounds[i + 1]``.

    Each word has a 64-bit hash, a head (its first eight bytes), and a byte offset and length.
    """

    hashes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]


def join_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into one buffer and return it with the text offsets.

    Each text is prefixed with a space, and the buffer is padded with eight trailing spaces.
    """
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    return data.tobytes() + b" " * 8, text_offsets


def split_at_spaces(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Split a buffer in the ``join_with_spaces`` layout into hashed words."""
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    chunks = sliding_uint64_view(data)
    heads = chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)

    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[word_idx] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    tail_hashes = mix64(mix64(tail_chunks) + offset.view(np.uint64))
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + np.add.reduceat(tail_hashes, offsets_from_counts(tail_counts)[:-1])
    )
    return Words(hashes, heads, starts, lengths, np.searchsorted(starts, text_offsets))


def replace_punctuation(data: bytes) -> np.ndarray:
    """Replace punctuation, ASCII symbols and control characters with spaces."""
    cleaned = np.frombuffer(bytearray(data.translate(_PUNCTUATION_TO_SPACE)), np.uint8)
    lead_idx = np.flatnonzero((cleaned == 0xC2) | (cleaned >= 0xE2))
    prefixes = cleaned[lead_idx].astype(np.int32) << 8 | cleaned[lead_idx + 1]
    for low, high, length in _MULTIBYTE_PUNCTUATION:
        cleaned[
            lead_idx[(prefixes >= low) & (prefixes <= high), None] + np.arange(length)
        ] = SPACE
    return cleaned


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data, text_offsets = join_with_spaces(texts)
    return split_at_spaces(
        np.frombuffer(data.translate(_LOWER_AND_SPACE), np.uint8), text_offsets
    )


def plain_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, treating punctuation as a separator."""
    data, text_offsets = join_with_spaces(pc.utf8_lower(texts))
    return split_at_spaces(replace_punctuation(data), text_offsets)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``size`` consecutive words; return the hashes and per-text offsets.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_counts, padding = words.counts, size - 1
    text_starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    padded = np.zeros(len(words.hashes) + padding * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = words.hashes
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
    return mix64(
        hashes[concat_ranges(text_starts, shingle_counts)]
    ), offsets_from_counts(shingle_counts)

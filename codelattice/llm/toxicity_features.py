"""Dense text features for toxicity classification."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codelattice.llm.arrays import LOW_BYTE_MASKS, offsets_from_counts
from codelattice.llm.words import (
    Words,
    join_with_spaces,
    split_at_spaces,
    replace_punctuation,
)

# Common English insults. Other words and other languages are learned from labelled texts.
INSULTS = """
    asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass filth fool
    freak fuck fucking garbage idiot idiotic idiots imbecile jerk loser losers lowlife moron moronic
    morons pathetic prick scum scumbag shit slut stupid trash ugly vermin whore worthless
"""
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus contigo usted ustedes vosotros
"""
# Leetspeak digits and symbols, and the letters they replace.
LOOKALIKES = b"013457@$!*"
LOOKALIKE_LETTERS = b"oieastasiu"

STEM_BYTES = (4, 5, 6, 7)
# Minimum evidence (log-likelihood ratio) for a learned term to count towards each tier.
EVIDENCE_TIERS = (4, 8, 16)
NEAR_WORDS = 5

FEATURES = (
    *(f"{kind}_density_{tier}" for kind in ("word", "stem") for tier in EVIDENCE_TIERS),
    "insult_density",
    "abuse_density",
    "abuse_count",
    "greatest_evidence",
    "second_person_density",
    "abuse_near_second_person",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "stretch_rate",
    "log_words",
)

_LOOKALIKE_TABLE = np.frombuffer(
    bytes.maketrans(LOOKALIKES, LOOKALIKE_LETTERS), np.uint8
)


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems, as ids from ``encode_terms``, with their evidence scores."""

    terms: np.ndarray
    evidence: np.ndarray

    def evidence_of(self, terms: np.ndarray) -> np.ndarray:
        """Look up each term's evidence score, returning 0 for unknown terms."""
        indices = pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(
            len(self.terms)
        )
        return np.append(self.evidence, np.float32(0))[indices.to_numpy()].reshape(
            terms.shape
        )


def _find_positions(data: bytes, characters: bytes) -> np.ndarray:
    lookup_table = bytes(code in characters for code in range(256))
    return np.flatnonzero(np.frombuffer(data.translate(lookup_table), bool))


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return (codes >= ord("a")) & (codes <= ord("z"))


def deobfuscate_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase words, decoding leetspeak between letters, as in 'id10t'.

    Also returns per-text counts of substitutions and of elongations (a letter three times in a row).
    """
    data, offsets = join_with_spaces(pc.utf8_lower(texts))
    codes = np.frombuffer(data, np.uint8)
    cleaned = replace_punctuation(data)
    leet_positions = _find_positions(data, LOOKALIKES)
    is_run_start = np.diff(leet_positions, prepend=-2) > 1
    run_starts = leet_positions[is_run_start]
    run_ends = leet_positions[np.roll(is_run_start, -1)]
    between_letters = _is_letter(codes[run_starts - 1]) & _is_letter(
        codes[run_ends + 1]
    )
    obfuscated = leet_positions[between_letters[np.cumsum(is_run_start) - 1]]
    cleaned[obfuscated] = _LOOKALIKE_TABLE[codes[obfuscated]]
    triples = np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]))
    elongated = triples[_is_letter(codes[triples])]
    counts_per_text = (
        np.diff(np.searchsorted(positions, offsets))
        for positions in (obfuscated, elongated)
    )
    return split_at_spaces(cleaned, offsets), *counts_per_text


def encode_terms(words: Words) -> np.ndarray:
    """Return word ids in row 0 and stem ids in the other rows, or 0 if a word is shorter than the stem."""
    stems = (
        (words.heads & LOW_BYTE_MASKS[size]) * (words.lengths >= size)
        for size in STEM_BYTES
    )
    return np.stack([words.hashes, *stems]).view(np.int64)


def _in_vocabulary(words: Words, vocabulary: str) -> np.ndarray:
    vocab_hashes = deobfuscate_words(pa.array([vocabulary]))[0].hashes
    return pc.is_in(words.hashes, pa.array(vocab_hashes)).to_numpy(zero_copy_only=False)


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` from each full text. Empty texts produce all zeros."""
    words, obfuscation_counts, elongation_counts = deobfuscate_words(texts)
    doc_indices = words.owners
    word_counts = np.maximum(words.counts, 1)

    def count_per_text(indexer: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices[indexer], minlength=len(texts))

    evidence = lexicon.evidence_of(encode_terms(words))
    evidence_by_kind = {"word": evidence[0], "stem": evidence[1:].max(axis=0)}
    word_evidence = np.maximum(*evidence_by_kind.values())
    max_evidence = np.zeros(len(texts))
    np.maximum.at(
        max_evidence, doc_indices[word_evidence > 0], word_evidence[word_evidence > 0]
    )
    is_insult = _in_vocabulary(words, INSULTS)
    is_pronoun = _in_vocabulary(words, SECOND_PERSON)
    abuse_pos = np.flatnonzero(is_insult | (word_evidence >= EVIDENCE_TIERS[1]))
    pronoun_cumsum = offsets_from_counts(is_pronoun)
    start = np.maximum(abuse_pos - NEAR_WORDS, words.bounds[doc_indices[abuse_pos]])
    end = np.minimum(
        abuse_pos + NEAR_WORDS + 1, words.bounds[doc_indices[abuse_pos] + 1]
    )

    data, offsets = join_with_spaces(texts)

    def byte_rate(characters: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(_find_positions(data, characters), offsets)
        ) / np.diff(offsets)

    features = {
        f"{kind}_density_{tier}": count_per_text(values >= tier) / word_counts
        for kind, values in evidence_by_kind.items()
        for tier in EVIDENCE_TIERS
    } | {
        "insult_density": count_per_text(is_insult) / word_counts,
        "abuse_density": count_per_text(abuse_pos) / word_counts,
        "abuse_count": count_per_text(abuse_pos),
        "greatest_evidence": max_evidence,
        "second_person_density": count_per_text(is_pronoun) / word_counts,
        "abuse_near_second_person": count_per_text(
            abuse_pos[pronoun_cumsum[end] > pronoun_cumsum[start]]
        )
        / word_counts,
        "capital_rate": byte_rate(string.ascii_uppercase.encode()),
        "punctuation_rate": byte_rate(string.punctuation.encode()),
        "exclamation_rate": byte_rate(b"!?"),
        "disguise_rate": obfuscation_counts / word_counts,
        "stretch_rate": elongation_counts / word_counts,
        "log_words": np.log1p(words.counts),
    }
    return np.column_stack([features[name] for name in FEATURES])

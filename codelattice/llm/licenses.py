"""License notice detection using patience alignment against templates.

A match must cover most of a template, so it must contain at least one of the template's longest
words. Tasks scan whole batches of text for these trigger words and align only around the hits.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from codelattice.llm.arrays import text_slices
from codelattice.llm.corpus import read_documents, sanitize_text
from codelattice.llm.license_templates import CATEGORIES, Template, standard_templates
from codelattice.llm.patience import align
from codelattice.llm.words import Words, plain_words

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {"license": pa.string(), "category": pa.string(), "coverage": pa.float64()}
        | dict.fromkeys(("first_word", "last_word"), pa.int64())
    )
)


class _Notice(NamedTuple):
    license: str
    category: str
    coverage: float
    first_word: int
    last_word: int
    # Alignment score: matched words minus missing and inserted words.
    fit: int


def _hash_words(text: str) -> list[int]:
    return plain_words(pa.array([text])).hashes.tolist()


class _HashedTemplate:
    """A license template represented as a sequence of word hashes."""

    def __init__(self, template: Template, min_coverage: float):
        self.template = template
        self.words = _hash_words(template.text)
        self.counts = Counter(self.words)
        self.key_words = set(_hash_words(template.key_words))
        self.needed = max(ceil(round(min_coverage * len(self.words), 6)), 1)
        # Padding on each side of the alignment window to allow for inserted words.
        self.slack = len(self.words) // 4 + 2

    def triggers(self) -> Iterator[tuple[int, int]]:
        """Return (index, word hash) pairs, at least one of which occurs in every match.

        Uses the longest keyword if there is one, otherwise enough of the longest words.
        """
        lengths = plain_words(pa.array([self.template.text])).lengths
        longest_first = sorted(
            enumerate(self.words), key=lambda entry: -lengths[entry[0]]
        )
        keyword = next(
            (word for _, word in longest_first if word in self.key_words), None
        )
        if keyword is not None:
            return (entry for entry in longest_first if entry[1] == keyword)
        return iter(longest_first[: len(self.words) - self.needed + 1])

    def match(self, word_hashes: np.ndarray, approx_start: int) -> _Notice | None:
        """Align the template near word offset ``approx_start``. Return None if it does not match."""
        start = max(approx_start - self.slack, 0)
        window = word_hashes[
            start : approx_start + len(self.words) + self.slack
        ].tolist()
        if not self.key_words.issubset(window):
            return None
        if (self.counts & Counter(window)).total() < self.needed:
            return None
        matched = [index for index, _ in align(window, self.words)]
        if len(matched) < self.needed or not self.key_words <= {
            window[i] for i in matched
        }:
            return None
        first = start + matched[0]
        last = start + matched[-1]
        score = 3 * len(matched) - len(self.words) - (last - first + 1)
        return _Notice(
            *self.template[:2], len(matched) / len(self.words), first, last, score
        )


def _resolve_overlaps(notices: list[_Notice], num_words: int) -> list[_Notice]:
    covered, selected = bytearray(num_words), []
    for notice in sorted(set(notices), key=lambda notice: (-notice.fit, notice)):
        span = slice(notice.first_word, notice.last_word + 1)
        if 2 * sum(covered[span]) < span.stop - span.start:
            covered[span] = b"\1" * (span.stop - span.start)
            selected.append(notice)
    return sorted(selected, key=lambda notice: (notice.first_word, notice))


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.triggered = defaultdict(list)
        for pattern in (
            _HashedTemplate(template, min_coverage) for template in templates
        ):
            for index, word in pattern.triggers():
                self.triggered[word].append((pattern, index))

    def scan(self, words: Words) -> list[list[tuple]]:
        triggers = pa.array(self.triggered.keys(), pa.uint64())
        hits = np.flatnonzero(pc.is_in(words.hashes, triggers))
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        candidates_by_text = defaultdict(set)
        columns = text_indices, hits - words.bounds[text_indices], words.hashes[hits]
        for text_index, offset, word in zip(*(column.tolist() for column in columns)):
            candidates_by_text[text_index].update(
                (pattern, offset - index) for pattern, index in self.triggered[word]
            )
        results = [[] for _ in words.counts]
        for text_index, candidates in candidates_by_text.items():
            hashes = words.of_text(text_index)
            notices = list(
                filter(
                    None,
                    (pattern.match(hashes, offset) for pattern, offset in candidates),
                )
            )
            results[text_index] = [
                notice[:-1] for notice in _resolve_overlaps(notices, len(hashes))
            ]
        return results


def with_license_notices(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
    column: str = "notices",
) -> DataFrame:
    """Add a column listing the license notices in each row's full text, in order, without a shuffle.

    Each notice has ``license``, ``category``, ``coverage`` (the fraction of template words aligned),
    and zero-based ``first_word`` and ``last_word``. Matching ignores case, punctuation and line
    breaks. When notices mostly overlap, the highest-scoring one is kept, with ties broken by name.

    Null or empty text yields no notices. All rows and other columns are preserved regardless of
    id; an existing column with the same name is replaced.
    """
    scanner = _LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        chunk_results = (
            scanner.scan(plain_words(texts[chunk])) for chunk in text_slices(texts)
        )
        return pa.array(
            [notices for result in chunk_results for notices in result], _NOTICES_TYPE
        )

    return documents.withColumn(
        column, F.arrow_udf(scan_batch, from_arrow_type(_NOTICES_TYPE))(sanitize_text())
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and its most restrictive notice."""
    scanned = with_license_notices(
        read_documents(spark, data_dir).select("doc_id", "text")
    )

    def build_sort_key(notice):
        restrictiveness = F.array_position(F.lit(list(CATEGORIES)), notice.category)
        return F.struct(
            restrictiveness, notice.coverage, -notice.first_word, notice.alias("notice")
        )

    most_restrictive = F.array_max(F.transform("notices", build_sort_key)).notice
    return scanned.select(
        "doc_id",
        F.size("notices").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        *(
            most_restrictive[field.name].alias(field.name)
            for field in _NOTICES_TYPE.value_type
        ),
    )

"""Helpers for building small synthetic corpora and collecting test results."""

from itertools import product
from random import Random

import pyarrow as pa

from tests.support.tables import collect

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string()}

_SYLLABLES = "ba de fi go hu ké lo mü na ri so tu".split()
_VOCABULARY = [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(_VOCABULARY, k=num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[pos], generate_text(rng, 1)]]
        )
    return " ".join(words)


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    records = [dict(zip(schema, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
    return df.repartition(partitions)


def with_extra_columns(df, names: str):
    """Add placeholder columns to test for collisions with an operator's internal column names."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names.split()))


def collect_sorted_tuples(df, *columns):
    rows = collect(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows), key=lambda row: (row[0] or 0, repr(row))
    )


def sort_by_id(rows, key="doc_id"):
    return sorted(
        rows if isinstance(rows, list) else collect(rows), key=lambda row: row[key]
    )

"""Latent semantic analysis of a sparse matrix, using randomized subspace iteration.

Rows are never densified, and the slot-by-slot Gram matrix is never materialized. Each iteration
multiplies a narrow basis by the matrix and its transpose in one pass, and only that basis is
collected to the driver. (Halko, Martinsson and Tropp, "Finding structure with randomness".)
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codelattice.session import checkpoint_with_count

_ITERATIONS = 3


def _normalize_rows(batch: pa.RecordBatch, rarity: np.ndarray) -> Iterator[tuple]:
    """Yield each row's slots and values, weighted by IDF (``rarity``) and L2-normalized."""
    columns = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("slots", "values")
    )
    for slots, values in zip(*columns):
        weighted = values * rarity[slots]
        yield slots, weighted / np.linalg.norm(weighted)


def _partial_products(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    partial_sum = np.zeros_like(basis)
    for batch in batches:
        for slots, values in _normalize_rows(batch, rarity):
            partial_sum[slots] += np.outer(values, values @ basis[slots])
    nonzero_slots = np.flatnonzero(partial_sum.any(axis=1))
    axes = {
        f"axis_{index}": column
        for index, column in enumerate(partial_sum[nonzero_slots].T.copy())
    }
    yield pa.record_batch({"slot": nonzero_slots, **axes})


def _project_batches(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [
            values @ basis[slots] for slots, values in _normalize_rows(batch, rarity)
        ]
        embeddings = pa.array(
            [vec / np.linalg.norm(vec) for vec in vectors], pa.list_(pa.float64())
        )
        yield pa.record_batch({"id": batch["id"], "embedding": embeddings})


def latent_vectors(
    cells: DataFrame, num_features: int, embedding_dim: int, seed: int
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``id`` of a sparse matrix.

    ``cells`` has one row per ``id`` and ``slot`` (a feature index below ``num_features``), each
    with a positive ``value``.
    """
    if embedding_dim > num_features:
        raise ValueError(
            "an embedding cannot have more dimensions than there are slots"
        )
    entries = F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("entries")
    sparse_rows = cells.groupBy("id").agg(entries)
    sparse_rows, row_count = checkpoint_with_count(
        sparse_rows.selectExpr("id", "entries.slot AS slots", "entries.value AS values")
    )

    def collect_matrix(slot_sums: DataFrame) -> np.ndarray:
        slots, *columns = (column.to_numpy() for column in slot_sums.toArrow())
        matrix = np.zeros((num_features, len(columns)))
        matrix[slots] = np.column_stack(columns)
        return matrix

    idf = np.log(
        (row_count + 2) / (collect_matrix(cells.groupBy("slot").count())[:, 0] + 1)
    )
    basis = np.random.default_rng(seed).standard_normal((num_features, embedding_dim))
    axes = [f"axis_{index}" for index in range(embedding_dim)]
    schema = ", ".join(["slot bigint", *(f"{axis} double" for axis in axes)])
    for _ in range(_ITERATIONS):
        products = sparse_rows.mapInArrow(
            partial(_partial_products, rarity=idf, basis=basis), schema
        )
        basis = np.linalg.qr(collect_matrix(products.groupBy("slot").sum(*axes))).Q
    project = partial(_project_batches, rarity=idf, basis=basis)
    return sparse_rows.mapInArrow(project, "id string, embedding array<double>")

"""Build each document's shingle set, ordered by exact document frequency, rarest first.

Exploding to one row per shingle would produce many times the size of the corpus. Instead, tasks
split their documents into batches. Each batch sends its distinct shingles, packed into arrays, to
the buckets that count them, and receives only those that occur in multiple documents. The rest
cannot appear in any intersection, so a join only needs their count.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codelattice.llm.arrays import (
    offsets_from_counts,
    flat,
    to_list_array,
    pack_arrays,
    run_offsets,
    text_slices,
    unpack_arrays,
)
from codelattice.llm.words import shingle_hashes, spaced_words
from codelattice.session import get_shuffle_partitions
from codelattice.sources.filesystem import Folder

# ``owners`` holds the document index for a token found in only one document of the batch, or the
# negated document count otherwise. ``ledger`` holds metadata that a batch routes back to itself:
# its documents' ids, sizes and digests, and the document indexes of its multi-document tokens.
_MESSAGES_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "batch": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "owners": pa.list_(pa.int16()),
        "frequencies": pa.list_(pa.int64()),
        "ledger": pa.binary(),
    }
)
_LEDGER_TYPES = (np.int64, np.int64, np.uint8, np.int64, np.int16)
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int64()),
    }
)


def _build_messages(**columns) -> pa.RecordBatch:
    num_rows = len(columns["batch"])
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _MESSAGES_SCHEMA
    }
    return pa.record_batch(null_columns | columns).cast(_MESSAGES_SCHEMA)


def _build_batch_requests(
    documents: pa.RecordBatch, batch_id: int, shingle_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    shingle_sets = []
    for chunk in text_slices(documents["text"]):
        hashes, offsets = shingle_hashes(
            spaced_words(documents["text"][chunk]), shingle_words
        )
        for tokens in map(np.sort, np.split(hashes.view(np.int64), offsets[1:-1])):
            shingle_sets.append(tokens[run_offsets(tokens)[:-1]])
    sizes = np.array(list(map(len, shingle_sets)), np.int64)
    tokens = np.concatenate(shingle_sets)
    order = np.argsort(tokens)
    tokens = tokens[order]
    doc_idx = np.repeat(np.arange(len(shingle_sets), dtype=np.int16), sizes)[order]

    token_offsets = run_offsets(tokens)
    counts = np.diff(token_offsets)
    distinct_tokens = tokens[token_offsets[:-1]]
    # Range-partition the tokens so that each bucket is a contiguous slice of the sorted array.
    bucket_ids = ((distinct_tokens >> 32) + 2**31) * buckets >> 32
    bucket_offsets = run_offsets(bucket_ids)
    yield _build_messages(
        bucket=bucket_ids[bucket_offsets[:-1]],
        batch=np.full(len(bucket_offsets) - 1, batch_id),
        tokens=to_list_array(distinct_tokens, bucket_offsets),
        owners=to_list_array(
            np.where(counts == 1, doc_idx[token_offsets[:-1]], -counts), bucket_offsets
        ),
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.uint8
    )
    is_multi_doc = np.repeat(counts > 1, counts)
    metadata = pack_arrays(
        documents["doc_id"].to_numpy(),
        sizes,
        digests,
        tokens[is_multi_doc],
        doc_idx[is_multi_doc],
    )
    yield _build_messages(
        bucket=[batch_id % buckets], batch=[batch_id], ledger=[metadata]
    )


def _build_requests(
    documents: Iterator[pa.RecordBatch],
    shingle_words: int,
    buckets: int,
    batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    batches = (
        rows[chunk]
        for rows in documents
        for chunk in text_slices(rows["text"], batch_bytes)
    )
    for batch_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        yield from _build_batch_requests(batch, batch_id, shingle_words, buckets)


def _build_replies(messages: pa.Table) -> pa.Table:
    """Count a bucket's tokens and reply to each batch with those found in multiple documents."""
    is_metadata = messages["ledger"].is_valid()
    requests = messages.filter(pc.invert(is_metadata))
    tokens = flat(requests["tokens"])
    owners = flat(requests["owners"])
    order = np.argsort(tokens)
    token_offsets = run_offsets(tokens[order])
    totals = np.diff(offsets_from_counts(np.maximum(-owners[order], 1))[token_offsets])
    frequencies = np.empty(len(tokens), np.int64)
    frequencies[order] = np.repeat(totals, np.diff(token_offsets))

    shared_idx = np.flatnonzero(frequencies > 1)
    reply_offsets = np.searchsorted(
        shared_idx,
        offsets_from_counts(pc.list_value_length(requests["tokens"]).to_numpy()),
    )
    replies = _build_messages(
        batch=requests["batch"].to_numpy(),
        tokens=to_list_array(tokens[shared_idx], reply_offsets),
        owners=to_list_array(owners[shared_idx], reply_offsets),
        frequencies=to_list_array(frequencies[shared_idx], reply_offsets),
    )
    non_empty_replies = pa.table(replies.filter(np.diff(reply_offsets) > 0))
    return pa.concat_tables([non_empty_replies, messages.filter(is_metadata)])


def _assemble_ordered_sets(messages: pa.Table, min_shared_ratio: Fraction) -> pa.Table:
    """Combine a batch's replies and metadata into frequency-ordered shingle sets."""
    metadata = messages["ledger"].drop_null()[0].as_py()
    doc_ids, sizes, digests, multi_doc_tokens, multi_doc_owners = unpack_arrays(
        metadata, _LEDGER_TYPES
    )
    tokens, owners, frequencies = map(
        flat, messages.select(["tokens", "owners", "frequencies"])
    )
    order = np.argsort(tokens)
    single_doc_idx = np.flatnonzero(owners >= 0)
    reply_idx = np.concatenate(
        (single_doc_idx, order[np.searchsorted(tokens[order], multi_doc_tokens)])
    )
    owners = np.concatenate((owners[single_doc_idx], multi_doc_owners))

    shared_counts = np.bincount(owners, minlength=len(doc_ids))
    is_candidate = (
        shared_counts * min_shared_ratio.denominator
        >= sizes * min_shared_ratio.numerator
    ) & (sizes > 0)
    reply_idx = reply_idx[is_candidate[owners]]
    owners = owners[is_candidate[owners]]
    reply_idx = reply_idx[
        np.lexsort((tokens[reply_idx], frequencies[reply_idx], owners))
    ]
    offsets = offsets_from_counts(shared_counts * is_candidate)
    digests = pa.array(
        [row.tobytes() for row in digests.reshape(-1, 16)], mask=~is_candidate
    )
    sorted_columns = to_list_array(tokens[reply_idx], offsets), to_list_array(
        frequencies[reply_idx], offsets
    )
    return pa.table([doc_ids, sizes, digests, *sorted_columns], schema=_SETS_SCHEMA)


def build_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    min_shared_ratio: Fraction,
    batch_bytes: int,
    staging_folder: Folder,
) -> DataFrame:
    """Return the ``doc_id`` and shingle set ``size`` for every row from ``prepare_texts``.

    If at least ``min_shared_ratio`` of the set occurs in other documents, the row also has a
    128-bit ``digest`` of the set, its shared ``tokens`` (64-bit hashes) sorted by frequency and
    then by value, and their ``frequencies``. Otherwise the digest is null and the arrays are empty.

    :param batch_bytes: bytes of text per batch; a bucket counts the shingles of twice that amount.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = get_shuffle_partitions(texts.sparkSession)
    buckets = max(total_bytes // (2 * batch_bytes), num_tasks)
    request_fn = partial(
        _build_requests,
        shingle_words=shingle_words,
        buckets=buckets,
        batch_bytes=batch_bytes,
    )

    def assemble_sets(messages: pa.Table) -> pa.Table:
        return _assemble_ordered_sets(messages, min_shared_ratio)

    schema = from_arrow_schema(_MESSAGES_SCHEMA)
    # Sort the rows so that a retried task produces identical batches.
    requests_df = texts.sortWithinPartitions("doc_id").mapInArrow(request_fn, schema)
    by_bucket = requests_df.repartitionById(num_tasks, "bucket").groupBy("bucket")
    # The requests are far larger than anything downstream, so free their disk space first.
    replies_df = staging_folder.stage_and_release(
        by_bucket.applyInArrow(_build_replies, schema)
    )
    return replies_df.groupBy("batch").applyInArrow(
        assemble_sets, from_arrow_schema(_SETS_SCHEMA)
    )

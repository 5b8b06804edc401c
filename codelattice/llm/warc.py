"""Write web pages to a deterministic, sorted, sharded WARC archive.

An archive is a folder of ``SHARD-NUMBER.warc.gz`` files and a ``manifest`` table. Reading the files
in name order yields the pages in id order. A task writes each file under a unique temporary name
and renames it on completion. All attempts of a task write the same bytes, so failed or duplicate
attempts are safe. The manifest lists the files from the attempts that Spark accepted and is the
source of truth for readers. The folder is renamed into place as the final step.

Tasks access the files through ``pyarrow.fs``, so the folder must be on a file system it supports.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codelattice.llm.corpus import deduplicate_by_id, read_pages, sanitize_text
from codelattice.llm.warc_records import (
    Page,
    Record,
    encode_warcinfo_record,
    encode_page_record,
    parse_records,
)
from codelattice.operators.groups import iter_rows
from codelattice.operators.keyed import lookup_join
from codelattice.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)
from codelattice.sources.filesystem import Folder, resolve_output_folder

MAX_SHARDS = 99_999

_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 8 << 20
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "sha256": pa.string()}
    | dict.fromkeys(("bytes", "records", "first_page_id", "last_page_id"), pa.int64())
)
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(("file", *Record._fields), pa.string())
    | {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings. The same settings and pages produce byte-identical output.

    :param file_bytes: maximum compressed file size; the writer rolls over before exceeding it.
        Only a file with a single page can be larger.
    :param shard_bytes: approximate payload size that one task sorts and writes.
    :param min_shards: approximate minimum number of shards, even for small inputs.
    :param min_revisit_bytes: minimum payload size to deduplicate; smaller payloads are stored again.
    :param date: capture timestamp written to every record.
    """

    file_bytes: int = 256 << 20
    shard_bytes: int = 2 << 30
    min_shards: int = 16
    min_revisit_bytes: int = 100
    date: datetime = datetime(1970, 1, 1, tzinfo=UTC)


class _WarcFileWriter:
    """Writer for a single WARC file, which stays at a temporary path until committed."""

    def __init__(self, uri: str, name: str, date: str):
        self.filesystem, self.folder = FileSystem.from_uri(uri)
        self.filesystem.create_dir(self.folder)
        self.name, self.temporary = (
            name,
            f"{self.folder}/_{name}.{uuid.uuid4().hex}.open",
        )
        self.stream = self.filesystem.open_output_stream(
            self.temporary, None, _BATCH_BYTES
        )
        self.digest = hashlib.sha256()
        self.size = 0
        self.page_ids = []
        self.write(encode_warcinfo_record(name, date))

    def write(self, gzip_member: bytes) -> None:
        self.stream.write(gzip_member)
        self.digest.update(gzip_member)
        self.size += len(gzip_member)

    def commit(self) -> pa.RecordBatch:
        """Close the file, move it to its final path and return its manifest row."""
        self.stream.close()
        self.filesystem.move(self.temporary, f"{self.folder}/{self.name}")
        ids = self.page_ids
        row = self.name, self.digest.hexdigest(), self.size, len(ids), ids[0], ids[-1]
        return pa.record_batch([[value] for value in row], schema=_MANIFEST_SCHEMA)


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
        writer = None
        file_index = 0
        original = (None, None)
        for _, page_id, url, payload, original_id in rows:
            if original_id is not None:
                original = original_id, url
                continue
            gzip_member = encode_page_record(
                Page(page_id, url, payload, *original), date
            )
            original = None, None
            if writer is None or writer.size + len(gzip_member) > file_bytes:
                if writer is not None:
                    yield writer.commit()
                writer = _WarcFileWriter(
                    uri, f"{shard:05d}-{file_index:05d}.warc.gz", date
                )
                file_index = file_index + 1
            writer.write(gzip_member)
            writer.page_ids.append(page_id)
        yield writer.commit()


def _assign_shard(page_sizes: DataFrame, total_weight: int, num_shards: int) -> Column:
    """Range-partition the page ids into shards of roughly equal weight.

    Spark's range partitioner draws a different sample on every run. Here pages are sampled
    deterministically by a hash of their id, with probability proportional to their weight.
    """
    stride = max(total_weight // (num_shards * _SAMPLES_PER_SHARD), 1)
    sampled = page_sizes.where(
        F.pmod(F.xxhash64("page_id"), F.lit(stride)) < F.col("weight")
    )
    ids = np.sort(sampled.select("page_id").toArrow()["page_id"].to_numpy())
    boundaries = (
        ids[np.arange(1, num_shards) * len(ids) // num_shards] if len(ids) else ids
    )

    def lookup_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, page_ids, "right"), pa.int32())

    return F.arrow_udf(lookup_shard, "int")("page_id")


def write_archive(
    pages: DataFrame,
    parent: Folder,
    name: str,
    settings: ArchiveSettings = ArchiveSettings(),
) -> Folder:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive folder.

    The payload is the UTF-8 encoded HTML, or empty for null. Among duplicate payloads, the page with
    the smallest id is a response and the others are revisits. A missing URL becomes ``urn:page:ID``;
    whitespace and non-ASCII characters in URLs are percent-encoded. Null and duplicate ids are
    handled by ``deduplicate_by_id``, and other columns are ignored. Empty input produces an archive
    with no WARC files. If the folder already exists, the call fails and leaves it unchanged.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    records = deduplicate_by_id(pages, "page_id", "html").select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    # The weight includes header overhead, so empty pages also count towards the shard size.
    payload_exprs = (
        "octet_length(payload) AS size",
        "size + 500L AS weight",
        "sha2(payload, 256) AS sha",
    )
    page_sizes, total_weight = checkpoint_with_metrics(
        records.selectExpr("page_id", "url", *payload_exprs), "coalesce(sum(weight), 0)"
    )
    dedup_candidates = page_sizes.where(F.col("size") >= settings.min_revisit_bytes)
    originals = dedup_candidates.groupBy("sha").agg(
        F.min("page_id").alias("original_id"), F.min_by("url", "page_id").alias("url")
    )
    revisits = lookup_join(dedup_candidates.drop("url"), originals, "sha").where(
        "page_id != original_id"
    )

    # A marker row identifying the original sorts just before each revisit, avoiding a payload join.
    revisit_markers = revisits.select("page_id", "url", "original_id")
    num_shards = min(
        max(ceil(total_weight / settings.shard_bytes), settings.min_shards), MAX_SHARDS
    )
    sorted_records = (
        records.unionByName(revisit_markers, allowMissingColumns=True)
        .select(_assign_shard(page_sizes, total_weight, num_shards).alias("shard"), "*")
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("page_id", F.asc_nulls_last("original_id"))
    )
    date = f"{settings.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def save(path: str) -> None:
        staging_dir = Folder(parent.spark, path)
        write_partition = partial(
            _write_shards,
            uri=staging_dir.uri(),
            file_bytes=settings.file_bytes,
            date=date,
        )
        manifest = sorted_records.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest.write.json((staging_dir / "manifest").path)

    return parent.add(name, save)


def read_manifest(archive: Folder) -> DataFrame:
    """Read the manifest: one row per file with its digest, size, page count and id range."""
    return archive.spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        (archive / "manifest").path
    )


class _DigestingReader(io.RawIOBase):
    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int = -1) -> bytes:
        data = self.stream.read(None if size < 0 else size)
        self.digest.update(data)
        return data


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    for name, expected_digest in iter_rows(batches):
        with filesystem.open_input_stream(
            f"{folder}/{name}", None, _BATCH_BYTES
        ) as stream:
            reader = _DigestingReader(stream)
            for record in parse_records(gzip.GzipFile(fileobj=reader, mode="rb")):
                rows.append((name, *record))
                buffered_bytes += len(record.payload or b"") + 500
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
            if reader.digest.hexdigest() != expected_digest:
                raise ValueError(f"{name} is not the file that the manifest lists")
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORDS_SCHEMA)


def read_archive(archive: Folder) -> DataFrame:
    """Read every ``Record`` with its source ``file``, streaming the files and verifying digests."""
    files = read_manifest(archive).select("file", "sha256")
    partitioned = files.repartition(get_shuffle_partitions(archive.spark), "file")
    return partitioned.mapInArrow(
        partial(_read_files, uri=archive.uri()), from_arrow_schema(_RECORDS_SCHEMA)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read back each page's record metadata with revisits resolved."""
    archive = write_archive(
        read_pages(spark, data_dir), resolve_output_folder(spark, output_dir), "pages"
    )
    records = checkpoint(read_archive(archive).drop("payload", "url", "date"))
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS original", "page_id AS refers_to"
    )
    # Responses use their own id as the join key; null keys would skew them all into one task.
    keyed_records = records.withColumn(
        "original", F.coalesce("refers_to_record", "record_id")
    )
    # Force a sort-merge join: Spark estimates the records' size from the manifest and would broadcast them.
    return keyed_records.join(responses.hint("merge"), "original", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "nullif(refers_to, page_id) AS refers_to",
    )

"""Folder operations for any file system that Spark can write to."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from codelattice.session import new_shared_path, eager_shuffle_cleanup

# Ids are hex strings: Snappy cannot compress them, but Zstandard halves them at its fastest level.
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Small row groups let one task's output, such as the nodes of a huge file, be read in parallel.
_STAGED_ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Folder:
    """A folder path accessed through a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, for use outside Spark."""
        filesystem, path = self._open()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        filesystem, path = self._open()
        if not filesystem.exists(path):
            return []
        names = (status.getPath().getName() for status in filesystem.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        filesystem, path = self._open()
        return filesystem.getContentSummary(path).getLength()

    def add(self, name: str, write_fn: Callable[[str], None]) -> "Folder":
        """Atomically write a new subfolder, failing if it already exists."""
        temp = self / f"_drafts/{uuid.uuid4().hex}"
        target = self / name
        write_fn(temp.path)
        filesystem, temp_path = temp._open()
        _, target_path = target._open()
        if filesystem.exists(target_path) or not filesystem.rename(
            temp_path, target_path
        ):
            raise OSError(f"cannot create {target.path}; is another writer at work?")
        return target

    def stage(self, df: DataFrame, **options: str) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, so repeated reads can prune columns."""
        path = (self / uuid.uuid4().hex).path
        writer = df.write.options(**options)
        writer.option("parquet.block.size", _STAGED_ROW_GROUP_BYTES).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_and_release(self, df: DataFrame, **options: str) -> DataFrame:
        """Stage a DataFrame and let Spark delete its shuffle files immediately afterwards."""
        with eager_shuffle_cleanup(self.spark):
            return self.stage(df, **options)

    def stage_in_turn(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Stage DataFrames sequentially and union them, so only one at a time has shuffle files."""
        staged = (self.stage_and_release(df, **COMPACT_PARQUET) for df in dfs)
        return reduce(DataFrame.union, staged)


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, defaulting to a unique path in the shared folder."""
    return Folder(spark, path or new_shared_path(spark))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary folder in the shared folder and delete it on exit."""
    folder = Folder(spark, new_shared_path(spark))
    filesystem, path = folder._open()
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)

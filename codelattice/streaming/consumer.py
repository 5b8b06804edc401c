"""Base class for streaming jobs, handling output folders, checkpoints and triggers."""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from codelattice.session import sql_settings
from codelattice.sources.filesystem import Folder

# The monitors keep state for every event they have seen, which does not fit on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so a concurrent start must not reset it midway.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Consumer[Source](ABC):
    """A streaming job that stores its tables and checkpoint in its own output subfolder.

    Recreating a consumer with the same output folder resumes it from its checkpoint.
    """

    name: ClassVar[str]
    output: Folder

    @property
    def folder(self) -> Folder:
        return self.output / self.name

    @property
    def checkpoint_folder(self) -> Folder:
        return self.folder / "checkpoint"

    @abstractmethod
    def writer(self, source: Source) -> DataStreamWriter:
        """Build the stream writer with its sink, but no trigger or checkpoint location."""

    def start(self, source: Source, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if it is unset.

        State is stored in RocksDB unless the session configures another state store provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(source).option(
            "checkpointLocation", self.checkpoint_folder.path
        )
        spark = self.output.spark
        with _START_LOCK:
            state_conf = {
                name: spark.conf.get(name, value)
                for name, value in _ROCKSDB_STATE_SETTINGS.items()
            }
            with sql_settings(spark, state_conf):
                return writer.trigger(**trigger).start()

    def catch_up(self, source: Source) -> Self:
        """Process all available input in as many micro-batches as needed, then stop."""
        finish(self.start(source))
        return self

    def committed_batch(self) -> int:
        """Return the last committed batch ID, or -1 if no batch has been committed."""
        names = (self.checkpoint_folder / "commits").names()
        return max((int(name) for name in names if name.isdigit()), default=-1)


def finish(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, stopping all of them if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

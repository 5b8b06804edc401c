"""Restart simulation to verify that the metadata sink recovers without data loss or duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codelattice.model import CheckFailedError
from codelattice.sources.filesystem import Folder
from codelattice.sources.keyed_table import KeyedTable, keep_latest
from codelattice.sources.message_log import get_output_log
from codelattice.streaming.sinks import MetadataSink


class AuditedMetadataSink(MetadataSink):
    """A metadata sink that also records consumed row counts per file and batch."""

    @property
    def consumed(self) -> KeyedTable:
        schema = "file_path string, batch_id bigint, count bigint"
        merge = keep_latest(["file_path", "batch_id"], ["count"])
        return KeyedTable(self.folder / "consumed", schema, merge)

    def store(self, events: DataFrame, batch_id: int) -> None:
        super().store(events, batch_id)
        counts = events.groupBy("file_path").count()
        self.consumed.upsert(
            counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )


def simulate_restart(
    before_stop: DataFrame, after_stop: DataFrame, output: Folder
) -> DataFrame:
    """Run the sink on ``before_stop``, then append ``after_stop`` to the log and restart it.

    Returns, per file, the number of rows each run consumed and the hash stored after each run.
    Raises ``CheckFailedError`` if new input does not advance the checkpoint.
    """
    log = get_output_log(output)
    sink = AuditedMetadataSink(output)

    def process_segment(messages: DataFrame) -> DataFrame:
        last_batch_id = sink.committed_batch()
        log.add_segment(messages)
        sink.catch_up(log)
        if sink.committed_batch() <= last_batch_id:
            raise CheckFailedError(
                f"new input did not advance the checkpoint past {last_batch_id}"
            )
        return sink.documents.read()

    first_df = process_segment(before_stop).selectExpr(
        "file_path", "sha256 AS sha256_first"
    )
    stop_batch_id = sink.committed_batch()
    final_df = process_segment(after_stop).selectExpr(
        "file_path", "sha256 AS sha256_final", "processed_at"
    )
    return (
        sink.consumed.read()
        .groupBy("file_path")
        .agg(
            F.expr(f"sum(if(batch_id <= {stop_batch_id}, count, 0)) AS rows_first"),
            F.expr(f"sum(if(batch_id > {stop_batch_id}, count, 0)) AS rows_second"),
        )
        .join(first_df, "file_path", "left")
        .join(final_df, "file_path", "left")
    )

"""Incremental parsing of edits reported by a file watcher."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from codelattice.model import EDIT_ORDER, Stamp
from codelattice.operators.classification import is_python_file, with_text
from codelattice.operators.extraction import with_status
from codelattice.operators.keyed import (
    broadcast_if_small,
    latest_per_key,
    prefilter_by_keys,
)
from codelattice.plans.checkout.publishing import publish
from codelattice.session import checkpoint, checkpoint_with_count
from codelattice.sources.file_buckets import tasks_for_text
from codelattice.sources.filesystem import resolve_output_folder
from codelattice.sources.keyed_table import KeyedTable, keep_latest
from codelattice.sources.message_log import MessageLog, get_output_log
from codelattice.sources.tables import SCHEMAS, stream_files, table_glob
from codelattice.streaming.consumer import Consumer

_FILE_STATE_SCHEMA = (
    "file_path string, edit_id bigint, edited_at timestamp, status string, error_type string, "
    "sha256 string, nodes bigint, edges bigint"
)
# A sort-only task can handle this many times as much text as a parsing task.
_TEXT_EXPANSION_FACTOR = 16


def _with_content(selected_edits: DataFrame, edits: DataFrame) -> DataFrame:
    """Join the selected edits to their content and deduplicate them.

    The partition count scales with total ``size``. Partitioning by edit rather than by file
    avoids skew from frequently saved files.
    """
    count, total_bytes = selected_edits.agg(F.count("*"), F.sum("size")).first()
    join_key = F.struct("file_path", *EDIT_ORDER).alias("edit")
    keys_df = selected_edits.select(join_key)
    content_df = prefilter_by_keys(edits.select(join_key, "content"), keys_df, count)
    num_partitions = tasks_for_text(
        edits.sparkSession, total_bytes or 0, _TEXT_EXPANSION_FACTOR
    )
    keys_df, content_df = (
        df.repartition(num_partitions, "edit") for df in (keys_df, content_df)
    )
    joined_df = content_df.join(keys_df.hint("shuffle_hash"), "edit")
    return checkpoint(joined_df.dropDuplicates(["edit"]).select("edit.*", "content"))


@dataclass(frozen=True)
class IncrementalParser(Consumer[DataFrame]):
    """Publishes the graph of each file's latest edit to a log and tracks the file's state.

    Delivery is at-least-once: messages are published before the state is stored. A crash in
    between resends them with the same IDs, and the sinks deduplicate them.
    """

    name = "incremental_parser"
    log: MessageLog

    @property
    def files(self) -> KeyedTable:
        """State table holding the result of each file's latest edit."""
        merge = keep_latest(["file_path"], EDIT_ORDER)
        return KeyedTable(self.folder / "files", _FILE_STATE_SCHEMA, merge)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.filter(is_python_file()).writeStream.foreachBatch(self.store)

    def store(self, edits: DataFrame, batch_id: int) -> None:
        # Select edits by metadata alone to avoid sorting all file contents.
        size_expr = "octet_length(file_path) + nvl(octet_length(content), 0L) AS size"
        metadata_df = edits.selectExpr("file_path", *EDIT_ORDER, size_expr)
        selected_edits = self._newer_than_stored(
            latest_per_key(metadata_df, ["file_path"], EDIT_ORDER)
        )
        new_edits = _with_content(selected_edits, edits)
        states = new_edits.filter("content IS NULL").selectExpr(
            "file_path",
            *EDIT_ORDER,
            "'DELETED' AS status",
            "string(NULL) AS error_type",
            "string(NULL) AS sha256",
            "0L AS nodes",
            "0L AS edges",
        )
        updated_files = new_edits.filter("content IS NOT NULL")
        if not updated_files.isEmpty():
            parse_results = publish(
                with_text(updated_files), self.log, Stamp(), carry=EDIT_ORDER
            )
            states = states.union(with_status(parse_results).select(states.columns))
        self.files.upsert(states)

    def _newer_than_stored(self, edits: DataFrame) -> DataFrame:
        """Filter out stale and duplicate edits so they cannot overwrite newer graphs."""
        edits, count = checkpoint_with_count(edits)
        if self.files.is_new():
            return edits
        incoming_df = edits.select("file_path", F.struct(*EDIT_ORDER).alias("offered"))
        stale_df = (
            self.files.read_unmerged()
            .join(broadcast_if_small(incoming_df, count), "file_path")
            .filter(F.struct(*EDIT_ORDER) >= F.col("offered"))
        )
        return checkpoint(edits.join(stale_df, "file_path", "left_anti"))


def stream_incremental_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and publish files as their edits arrive, and return each file's current state."""
    output = resolve_output_folder(spark, output_dir)
    parser = IncrementalParser(output, get_output_log(output))
    edits = stream_files(
        spark, table_glob(data_dir, "file_edits"), SCHEMAS["file_edits"]
    )
    return parser.catch_up(edits).files.read()

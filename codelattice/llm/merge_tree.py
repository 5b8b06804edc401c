"""Multi-round merge of sorted runs that keeps the size of each merge independent of corpus size.

With a fan-in of ``k``, there are ``k ** rounds`` nodes, numbered in base ``k``. In each round, a
node partitions its run into ``k`` segments by the next digit of the key hash and exchanges them
with the nodes whose ids differ from its own only in that digit. For any single key, this forms a
radix-``k`` binomial tree rooted at the node the key hashes to. The trees have different roots and
are all merged concurrently, so the load stays balanced across nodes in every round.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from codelattice.session import get_shuffle_partitions

# The segments of a run, as pairs of (hash digit shared by the keys, encoded entries).
type Pieces = Iterable[tuple[int, bytes]]

_PIECES_SCHEMA = "node int, piece binary"


@dataclass(frozen=True)
class MergeTree:
    """Merge topology, defined by the fan-in and the number of rounds."""

    fan_in: int
    rounds: int

    @classmethod
    def over(cls, min_nodes: int, max_fan_in: int) -> "MergeTree":
        """Build a tree with at least ``min_nodes`` nodes, minimizing rounds and then fan-in."""
        if max_fan_in < 2:
            raise ValueError("a merge needs a fan-in of at least 2")
        rounds = next(height for height in count(1) if max_fan_in**height >= min_nodes)
        return cls(
            next(fan_in for fan_in in count(2) if fan_in**rounds >= min_nodes), rounds
        )

    @property
    def nodes(self) -> int:
        """The number of merges in a round."""
        return self.fan_in**self.rounds

    def _addressed(self, segments: Pieces, sender: int, level: int) -> pa.RecordBatch:
        # Route by the most significant digit first, so runs from a few partitions reach all nodes.
        stride = self.fan_in ** (self.rounds - 1 - level)
        first_peer = sender - sender // stride % self.fan_in * stride
        segments = list(segments)
        target_nodes = pa.array(
            [first_peer + digit * stride for digit, _ in segments], pa.int32()
        )
        encoded = pa.array([segment for _, segment in segments], pa.binary())
        return pa.record_batch({"node": target_nodes, "piece": encoded})

    def _at_nodes(self, df: DataFrame, merge_fn: Callable, schema: str) -> DataFrame:
        num_tasks = min(self.nodes, get_shuffle_partitions(df.sparkSession))
        return (
            df.repartitionById(num_tasks, "node")
            .groupBy("node")
            .applyInArrow(merge_fn, schema)
        )

    def run(
        self,
        df: DataFrame,
        sort_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Pieces]],
        merge_fn: Callable[[list[bytes], int], Pieces],
        finalize_fn: Callable[[list[bytes]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Sort each partition into runs and merge them, using one shuffle per round.

        :param sort_fn: sorts a partition into runs, each split into segments by hash digit 0.
        :param merge_fn: merges segments and splits the result by the hash digit at the given index.
        :param finalize_fn: merges segments that contain all entries for their keys into output rows.
        """

        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sender = TaskContext.get().partitionId() % self.nodes
            return (
                self._addressed(segments, sender, 0) for segments in sort_fn(batches)
            )

        def make_intermediate_merge(level: int) -> Callable[[pa.Table], pa.Table]:
            def merge(group: pa.Table) -> pa.Table:
                segments = merge_fn(group["piece"].to_pylist(), level)
                return pa.table(
                    self._addressed(segments, group["node"][0].as_py(), level)
                )

            return merge

        def finalize_group(group: pa.Table) -> pa.Table:
            return finalize_fn(group["piece"].to_pylist())

        segments_df = df.mapInArrow(sort_partition, _PIECES_SCHEMA)
        for level in range(1, self.rounds):
            segments_df = self._at_nodes(
                segments_df, make_intermediate_merge(level), _PIECES_SCHEMA
            )
        return self._at_nodes(segments_df, finalize_group, schema)

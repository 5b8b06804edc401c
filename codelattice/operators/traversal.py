"""Shortest paths over a graph split into partitions of bounded size.

One join per hop would shuffle the graph once for every arc on its longest path. Code graphs have
strong locality, however: syntax and flow edges stay within a file, calls and most imports within
a package. Each task therefore traverses a whole partition in memory, and only cross-partition
arcs are joined. (Tian et al., "From 'think like a vertex' to 'think like a graph'", VLDB 2013.)
When a path crosses partitions repeatedly, as in a huge file that had to be split, path-doubling
shortcuts cover it in a logarithmic number of rounds. Both optimizations affect only performance;
results are exact for any graph.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codelattice.operators.groups import map_groups
from codelattice.operators.keyed import broadcast_if_small, with_endpoints
from codelattice.session import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from codelattice.sources.filesystem import Folder, scratch_folder

MAX_PARTITION_ARCS = 200_000
ARC_COLUMNS = ("source_id", "target_id", "source_part", "target_part")

_ARC, _KNOWN, _OFFER = range(3)
_ARCS_PER_VERTEX = 4
# Two shortcuts let a chain be traversed quickly even if its arcs are bidirectional.
_SHORTCUTS_PER_VERTEX = 2
# Most searches converge too quickly for shortcuts to be worth building.
_ROUNDS_BEFORE_SHORTCUTS = 2
# Shortcuts longer than 2 ** 30 arcs would overflow the ``hops`` column.
_MAX_DOUBLINGS = 30


@dataclass(frozen=True)
class Graph:
    """``vertices`` have ``id``, ``part`` and any attributes; ``arcs`` have the ARC_COLUMNS."""

    vertices: DataFrame
    arcs: DataFrame
    max_part_arcs: int

    def seeds(self, condition: Column | str) -> DataFrame:
        """Return the vertices matching a condition, each as the origin of a search."""
        return self.vertices.filter(condition).selectExpr(
            "part", "id", "id AS origin", "0 AS hops"
        )


def _split_oversized_partitions(
    vertices: DataFrame,
    partition_rows: DataFrame,
    max_rows: int,
    split_key: Column | str,
) -> DataFrame | None:
    """Split partitions with over ``max_rows`` rows in ``partition_rows``, or return None if all fit."""
    oversized, oversized_count = checkpoint_with_count(
        partition_rows.groupBy("part")
        .count()
        .filter(F.col("count") > max_rows)
        .selectExpr("part", f"ceil(2 * count / {max_rows}) AS pieces")
    )
    if not oversized_count:
        return None
    joined = vertices.join(
        broadcast_if_small(oversized, oversized_count), "part", "left"
    )
    salt = F.pmod(F.xxhash64(split_key), F.col("pieces"))
    return checkpoint(
        joined.withColumn("part", F.xxhash64("part", salt)).drop("pieces")
    )


def _assign_arc_partitions(arcs: DataFrame, vertices: DataFrame) -> DataFrame:
    joined = with_endpoints(
        arcs.select("source_id", "target_id"), vertices.select("id", "part")
    )
    return joined.select(*ARC_COLUMNS)


def build_graph(
    vertices: DataFrame,
    arcs: DataFrame,
    homes: Sequence[Column | str],
    max_part_arcs: int = MAX_PARTITION_ARCS,
) -> Graph:
    """Partition a graph and drop arcs with an unknown endpoint.

    ``homes`` lists partition keys from coarsest to finest. Vertices are partitioned by the first
    key. A partition with too many vertices is split by the next key, and finally by id. A
    partition with too many internal arcs is also split by id.
    """
    max_part_vertices = max_part_arcs // _ARCS_PER_VERTEX
    vertices, count = checkpoint_with_count(
        vertices.withColumn("part", F.xxhash64(homes[0]))
    )
    if count > max_part_vertices:
        for split_key in (*homes[1:], "id"):
            repartitioned = _split_oversized_partitions(
                vertices, vertices, max_part_vertices, split_key
            )
            if repartitioned is None:
                break
            vertices = repartitioned

    arcs, count = checkpoint_with_count(_assign_arc_partitions(arcs, vertices))
    internal_arcs = arcs.filter("source_part = target_part").selectExpr(
        "source_part AS part"
    )
    if count > max_part_arcs and (
        repartitioned := _split_oversized_partitions(
            vertices, internal_arcs, max_part_arcs, "id"
        )
    ):
        vertices = repartitioned
        arcs = checkpoint(_assign_arc_partitions(arcs, repartitioned))
    return Graph(vertices, arcs, max_part_arcs)


def reverse_arcs(arcs: DataFrame) -> DataFrame:
    """Swap the source and target of every arc."""
    return arcs.select("target_id", "source_id", "target_part", "source_part").toDF(
        *ARC_COLUMNS
    )


def _search_partition(
    rows: Iterator[tuple], keep: int, arc_length: int
) -> Iterator[tuple]:
    """Run Dijkstra from a partition's candidate labels. Yield the best labels, flagging new ones."""
    successors = defaultdict(list)
    for _, search_rows in groupby(rows, itemgetter(0)):
        labels, queue = defaultdict(list), []
        for _, role, vertex, other, hops in search_rows:
            if role == _ARC:
                successors[vertex].append(other)
            else:
                queue.append((hops, other, vertex, role == _OFFER))
        heapify(queue)
        while queue:
            hops, origin, vertex, is_new = heappop(queue)
            settled_origins = labels[vertex]
            if len(settled_origins) < keep and origin not in settled_origins:
                settled_origins.append(origin)
                yield vertex, origin, hops, is_new
                for successor in successors.get(vertex, ()) if is_new else ():
                    heappush(queue, (hops + arc_length, origin, successor, True))


def _select_top_labels(labels: DataFrame, keep: int | None) -> DataFrame:
    if keep != 1:
        labels = labels.groupBy("part", "id", "origin").agg(F.min("hops").alias("hops"))
    if keep is None:
        return labels
    # Spark applies this limit map-side before the shuffle, so high-degree vertices cause no skew.
    rank = F.row_number().over(
        Window.partitionBy("part", "id").orderBy("hops", "origin")
    )
    return labels.withColumn("rank", rank).filter(F.col("rank") <= keep).drop("rank")


def _generate_shortcuts(arcs: DataFrame, scratch: Folder) -> Iterator[DataFrame]:
    """Yield the endpoints and ``length`` of sampled walks of 2 arcs, then 4, 8 and so on.

    Each vertex keeps a few outgoing and a few incoming walks, and doubles them by joining with
    the walks at their other endpoint. The number of walks therefore stays linear in the graph
    size, yet all walks on chains and in trees are covered, regardless of arc direction.
    """
    walks = arcs.selectExpr(
        """stack(2, true, source_id, source_part, target_id, target_part,
                    false, target_id, target_part, source_id, source_part)
           AS (forward, near, near_part, far, far_part)"""
    )

    def sample_walks(candidates: DataFrame) -> DataFrame:
        vertex_window = Window.partitionBy("near", "near_part", "forward")
        rank = F.dense_rank().over(vertex_window.orderBy(F.xxhash64("near", "far")))
        ranked = candidates.filter("near != far").withColumn("rank", rank)
        sampled = ranked.filter(F.col("rank") <= _SHORTCUTS_PER_VERTEX).drop("rank")
        return scratch.stage(sampled.distinct())

    walks, length = sample_walks(walks), 1
    while True:
        prefixes = walks.withColumnsRenamed({"far": "id", "far_part": "part"})
        suffixes = walks.withColumnsRenamed({"near": "id", "near_part": "part"})
        walks = sample_walks(
            prefixes.join(suffixes, ["id", "part", "forward"]).drop("id", "part")
        )
        length *= 2
        yield walks.selectExpr(
            "if(forward, near, far) AS id",
            "if(forward, near_part, far_part) AS part",
            "if(forward, far, near) AS target_id",
            "if(forward, far_part, near_part) AS target_part",
            f"{length} AS length",
        )


def find_nearest_origins(
    arcs: DataFrame, seeds: DataFrame, keep: int | None = 1, arc_length: int = 1
) -> DataFrame:
    """Find the nearest origins and their distances for each vertex reachable from the seeds.

    The seeds and the result both have ``part``, ``id``, ``origin`` and ``hops``. Ties are broken
    by the smallest origin. Cycles and paths of any length are supported. The number of rounds is
    bounded by the partition crossings on a shortest path, and is logarithmic on chains and trees.

    :param keep: number of origins to find per vertex; None finds all that reach it.
    :param arc_length: weight of each arc. 0 makes all origins equidistant, so finds the smallest.
    """

    def to_search_rows(labels: DataFrame, role: int) -> DataFrame:
        # With no limit, origins are independent and are searched one by one to bound task memory.
        search_key = "origin" if keep is None else "''"
        return labels.selectExpr(
            "part",
            f"{search_key} AS search",
            f"{role} AS role",
            "id",
            "origin AS other",
            "hops",
        )

    def run_local_search(rows: DataFrame) -> DataFrame:
        search_fn = partial(_search_partition, keep=keep or 1, arc_length=arc_length)
        schema = "id string, origin string, hops int, is_new boolean"
        return map_groups(rows, ["part"], ["search"], search_fn, schema)

    def propagate_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
        hops_expr = f"hops + {arc_length} * length AS hops"
        joined = labels.join(links, ["id", "part"])
        return joined.selectExpr(
            "target_part AS part", "target_id AS id", "origin", hops_expr
        )

    def select_internal_arcs(arcs_df: DataFrame) -> DataFrame:
        return arcs_df.filter("source_part = target_part").selectExpr(
            "source_part", "string(NULL)", str(_ARC), "source_id", "target_id", "0"
        )

    initial_labels = checkpoint(
        run_local_search(
            to_search_rows(seeds, _OFFER).union(select_internal_arcs(arcs))
        )
    )
    boundary_arcs, boundary_count = checkpoint_with_count(
        arcs.filter("source_part != target_part")
    )
    if not boundary_count:
        return initial_labels.drop("is_new")

    # Only partitions with an incoming cross-partition arc can still change.
    active_partitions = broadcast_if_small(
        boundary_arcs.selectExpr("target_part AS part"), boundary_count
    )
    arcs = checkpoint(
        arcs.join(active_partitions, F.col("target_part") == F.col("part"), "left_semi")
    )
    outgoing_arcs = boundary_arcs.withColumnsRenamed(
        {"source_id": "id", "source_part": "part"}
    )
    outgoing_arcs = broadcast_if_small(
        outgoing_arcs.withColumn("length", F.lit(1)), boundary_count
    )
    labels, candidates = initial_labels.join(
        active_partitions, "part", "left_semi"
    ), propagate_labels(initial_labels, outgoing_arcs)
    with scratch_folder(arcs.sparkSession) as scratch:
        shortcuts = chain(
            [None] * _ROUNDS_BEFORE_SHORTCUTS,
            islice(_generate_shortcuts(arcs, scratch), _MAX_DOUBLINGS),
        )
        while True:
            rows = to_search_rows(_select_top_labels(candidates, keep), _OFFER).union(
                to_search_rows(labels, _KNOWN)
            )
            labels, has_updates = checkpoint_with_metrics(
                run_local_search(rows.union(select_internal_arcs(arcs))), "any(is_new)"
            )
            if not has_updates:
                return (
                    initial_labels.join(active_partitions, "part", "left_anti")
                    .union(labels)
                    .drop("is_new")
                )
            candidates = propagate_labels(labels.filter("is_new"), outgoing_arcs)
            if (shortcut_arcs := next(shortcuts, None)) is not None:
                candidates = candidates.union(propagate_labels(labels, shortcut_arcs))

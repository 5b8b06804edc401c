"""Connected components and strongly connected components (SCCs)."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codelattice.operators.contraction import linked_components, remap_column
from codelattice.operators.groups import map_groups
from codelattice.operators.keyed import broadcast_if_small, lookup_join, with_endpoints
from codelattice.operators.traversal import (
    ARC_COLUMNS,
    Graph,
    find_nearest_origins,
    reverse_arcs,
)
from codelattice.session import checkpoint, checkpoint_with_count
from codelattice.sources.filesystem import Folder, scratch_folder


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``part``, ``id`` and ``component`` (the component's smallest id).

    Each task contracts the components within its partition. These local components are then
    merged by contracting the cross-partition arcs.
    """
    local_arcs = graph.arcs.filter("source_part = target_part")
    local_labels = find_nearest_origins(
        local_arcs.union(reverse_arcs(local_arcs)), graph.seeds("true"), arc_length=0
    )
    local_labels = local_labels.selectExpr("part", "id", "origin AS component")
    cross_arcs = graph.arcs.filter("source_part != target_part")
    component_edges = with_endpoints(cross_arcs, local_labels.select("id", "component"))
    with scratch_folder(local_labels.sparkSession) as scratch:
        component_edges = scratch.stage(
            component_edges.select("source_component", "target_component").distinct()
        )
        mapping, max_rows = linked_components(component_edges, scratch)
        return (
            checkpoint(remap_column(local_labels, "component", mapping, max_rows))
            if max_rows
            else local_labels
        )


def post_order[V](
    start: V, neighbours: dict[V, list[V]], visited: set[V]
) -> Iterator[V]:
    """Yield unvisited vertices in depth-first post-order from ``start``, updating ``visited``."""
    stack = [(None, iter([start]))]
    while stack:
        next_vertex = next(
            (vertex for vertex in stack[-1][1] if vertex not in visited), None
        )
        if next_vertex is not None:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(neighbours.get(next_vertex, ()))))
        elif (finished := stack.pop()[0]) is not None:
            yield finished


def _find_partition_cycles(arcs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield ``(vertex, leader)`` for SCCs of two or more vertices, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in arcs:
        successors[source].append(target)
        predecessors[target].append(source)
    visited, assigned = set(), set()
    finish_order = [
        vertex
        for start in successors
        for vertex in post_order(start, successors, visited)
    ]
    for leader in reversed(finish_order):
        members = list(post_order(leader, predecessors, assigned))
        if len(members) > 1:
            yield from ((member, leader) for member in members)


def _prune_acyclic_partitions(arcs: DataFrame) -> DataFrame:
    """Drop cross-partition arcs that touch a source or sink of the partition-level graph.

    Iteratively trimming this small graph is much cheaper than a traversal. Trimming continues while
    each iteration removes at least 20% of its edges, so the iteration count is logarithmic.
    """
    part_cols = ["source_part", "target_part"]
    cross_arcs = arcs.filter("source_part != target_part")
    part_edges, edge_count = checkpoint_with_count(
        cross_arcs.select(part_cols).distinct()
    )
    while previous_count := edge_count:
        remaining_edges = part_edges
        for join_key, opposite_col in (part_cols, part_cols[::-1]):
            partitions = broadcast_if_small(
                part_edges.select(opposite_col).toDF(join_key), edge_count
            )
            remaining_edges = remaining_edges.join(partitions, join_key, "left_semi")
        part_edges, edge_count = checkpoint_with_count(remaining_edges)
        if 5 * edge_count > 4 * previous_count:
            break
    remaining_arcs = cross_arcs.join(
        broadcast_if_small(part_edges, edge_count), part_cols, "left_semi"
    )
    return checkpoint(
        arcs.filter("source_part = target_part").unionByName(remaining_arcs)
    )


def _propagate_pivot_labels(arcs: DataFrame, cross_arcs: DataFrame) -> DataFrame:
    """Label vertices with their minimum upstream (``before``) and downstream (``after``) pivots.

    Pivots are the targets of cross-partition arcs. They are ordered by hash to avoid worst-case
    behaviour on chains of sorted ids. The forward and backward traversals run together on two
    copies of each partition, with the direction encoded in the lowest bit of the partition id.
    """

    def encode_partition(part_col: str, direction: int) -> str:
        return f"shiftleft({part_col}, 1) | {direction}"

    def tag_direction(input_arcs: DataFrame, direction: int) -> DataFrame:
        part_exprs = (
            f"{encode_partition(part_col, direction)} AS {part_col}"
            for part_col in ("source_part", "target_part")
        )
        return input_arcs.selectExpr("source_id", "target_id", *part_exprs)

    pivots = cross_arcs.select("target_part", "target_id").distinct()
    seeds = pivots.selectExpr(
        f"explode(array({encode_partition('target_part', 0)}, {encode_partition('target_part', 1)})) AS part",
        "target_id AS id",
        "concat(hex(xxhash64(target_id)), ' ', target_id) AS origin",
        "0 AS hops",
    )
    bidirectional_arcs = tag_direction(arcs, 0).union(
        tag_direction(reverse_arcs(arcs), 1)
    )
    return (
        find_nearest_origins(bidirectional_arcs, seeds, arc_length=0)
        .withColumn("pivot", F.expr("substr(origin, instr(origin, ' ') + 1)"))
        .groupBy("id")
        .agg(
            F.expr("min(pivot) FILTER (WHERE part & 1 = 0) AS before"),
            F.expr("min(pivot) FILTER (WHERE part & 1 = 1) AS after"),
        )
    )


def _cross_partition_components(
    arcs: DataFrame, scratch: Folder
) -> Iterator[DataFrame]:
    """Yield complete SCCs as ``id, leader`` DataFrames, including all SCCs that span partitions.

    A vertex whose upstream and downstream pivots match belongs to that pivot's SCC. Vertices in any
    other SCC share one pivot pair, so arcs between different pairs can be dropped.
    """
    while not (cross_arcs := arcs.filter("source_part != target_part")).isEmpty():
        pivot_labels = checkpoint(_propagate_pivot_labels(arcs, cross_arcs))
        yield pivot_labels.filter("before = after").selectExpr("id", "before AS leader")
        unresolved_arcs = with_endpoints(arcs, pivot_labels.filter("before != after"))
        same_label_arcs = unresolved_arcs.filter(
            "source_before = target_before AND source_after = target_after"
        )
        # A checkpoint would retain the join size estimates, which grow without bound in a loop.
        arcs = scratch.stage(same_label_arcs.select(*ARC_COLUMNS))


def strong_components(graph: Graph) -> DataFrame:
    """Find the strongly connected components with at least two vertices.

    Returns one row per member ``id``, with ``component`` (the SCC's smallest id) and its ``size``.
    """
    arcs = _prune_acyclic_partitions(graph.arcs)
    local_arcs = arcs.filter("source_part = target_part").drop("target_part")
    members = map_groups(
        local_arcs,
        ["source_part"],
        [],
        _find_partition_cycles,
        "id string, leader string",
    )
    with scratch_folder(local_arcs.sparkSession) as scratch:
        component_dfs = list(_cross_partition_components(arcs, scratch))
    if component_dfs:
        cross_members = reduce(DataFrame.union, component_dfs)
        members = (
            members.join(cross_members, "id", "left_anti")
            .select(cross_members.columns)
            .union(cross_members)
        )
    members = checkpoint(members)
    components = members.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components.filter("size > 1"), "leader").select(
        "id", "component", "size"
    )

"""Tests for the generic operators, validated against brute-force results on random input."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from codelattice.operators.components import connected_components, strong_components
from codelattice.operators.traversal import (
    build_graph,
    find_nearest_origins,
    reverse_arcs,
)
from tests.support.brute_force import shortest_distances


@pytest.fixture(scope="module")
def labelled_times():
    rng = Random(1)
    rows = [
        (key, t, rng.choice("aaab")) for key in "xy" for t in rng.sample(range(400), 90)
    ]
    return sorted([*rows, ("alone", 5, "a")])


class RandomGraph:
    """A sparse random graph over four partition keys, with cross-partition arcs and cycles.

    When `max_part_arcs` exceeds 1000, a long cycle is added under a fifth key.
    """

    def __init__(self, spark, seed, max_part_arcs):
        rng = Random(seed)
        self.ids = [
            f"{partition_key}{index:02d}"
            for partition_key in "abcd"
            for index in range(12)
        ]
        arcs = [
            (v, f"{v[0]}{rng.randrange(12):02d}") for v in rng.choices(self.ids, k=70)
        ]
        arcs += [tuple(rng.sample(self.ids, 2)) for _ in range(14)]
        for _ in range(3):
            first, second, third = rng.sample(self.ids, 3)
            arcs += [(first, second), (second, third), (third, first)]
        if max_part_arcs > 1000:
            cycle = [f"r{index}" for index in rng.sample(range(300), 300)]
            self.ids += cycle
            arcs += zip(cycle, cycle[1:] + cycle[:1])
        self.arcs = arcs
        self.graph = build_graph(
            spark.createDataFrame([(v,) for v in self.ids], "id string"),
            spark.createDataFrame(
                [*arcs, ("a00", "unknown")], ["source_id", "target_id"]
            ),
            homes=[F.substring("id", 1, 1)],
            max_part_arcs=max_part_arcs,
        )

    def reach(self, both_ways=False):
        successors = defaultdict(list)
        for source, target in self.arcs:
            successors[source].append(target)
            if both_ways:
                successors[target].append(source)
        return {vertex: shortest_distances(vertex, successors) for vertex in self.ids}


@pytest.fixture(
    scope="module", params=[(1, 10_000), (2, 20)], ids=["whole homes", "split homes"]
)
def example(spark, request):
    return RandomGraph(spark, *request.param)


def test_large_partitions_are_split(spark):
    vertices = spark.range(3000).selectExpr("string(id) AS id")
    star_arcs = vertices.selectExpr("'0' AS source_id", "id AS target_id")
    graph = build_graph(
        vertices, star_arcs, homes=[F.lit("hot"), F.length("id")], max_part_arcs=500
    )
    local_arcs = graph.arcs.filter("source_part = target_part").select("source_part")
    sizes_df = graph.vertices.select("part").union(local_arcs).groupBy("part").count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 500
    assert find_nearest_origins(graph.arcs, graph.seeds("id = '0'")).count() == 3000


def test_dense_partitions_are_split(spark):
    vertices = spark.range(100).selectExpr("string(id) AS id")
    arcs = spark.range(5000).selectExpr(
        "string(id % 100) source_id", "string(id div 50) target_id"
    )
    graph = build_graph(vertices, arcs, homes=[F.lit("dense")], max_part_arcs=500)
    sizes_df = (
        graph.arcs.filter("source_part = target_part").groupBy("source_part").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 500 and graph.arcs.count() == 5000


@pytest.mark.parametrize("keep", [1, 2, None])
def test_nearest_origins(example, keep):
    distances = example.reach()
    origins = [vertex for vertex in example.ids if vertex.endswith(("00", "07"))]

    def rank_origins(vertex):
        return sorted(
            (distances[src][vertex], src) for src in origins if vertex in distances[src]
        )

    expected = [
        (vertex, hops, origin)
        for vertex in sorted(example.ids)
        for hops, origin in rank_origins(vertex)[:keep]
    ]
    seeds = example.graph.seeds(F.col("id").isin(origins))
    actual_df = find_nearest_origins(example.graph.arcs, seeds, keep)
    assert sorted(actual_df.select("id", "hops", "origin").collect()) == expected


def make_cross_partition_chain(spark, hops):
    """Build a path of mostly cross-partition arcs, with a leaf attached at each hop."""
    chain = spark.range(hops).selectExpr(
        "string(id) AS source_id", "string(id + 1) AS target_id"
    )
    arcs = chain.union(chain.selectExpr("source_id", "'leaf ' || source_id"))
    vertices = arcs.selectExpr("explode(array(source_id, target_id)) AS id").distinct()
    return build_graph(vertices, arcs, homes=[F.lit("one file")], max_part_arcs=40)


def test_cross_partition_traversal_job_count_is_logarithmic(spark, executions):
    job_counts = []
    for hops in (30, 1000):
        graph = make_cross_partition_chain(spark, hops)
        assert graph.arcs.filter("source_part != target_part").count() > 1.5 * hops
        with executions.tagged() as tag:
            rows = find_nearest_origins(graph.arcs, graph.seeds("id = '0'")).collect()
        assert len(rows) == 2 * hops + 1
        assert all(
            row.hops == int(row.id.split()[-1]) + ("leaf" in row.id) for row in rows
        )
        job_counts.append(executions.jobs(tag))
    assert job_counts[1] <= min(2 * job_counts[0], 150)


def test_reverse_traversal_job_count_is_bounded(spark, executions):
    graph = make_cross_partition_chain(spark, 200)
    with executions.tagged() as tag:
        actual_df = find_nearest_origins(
            reverse_arcs(graph.arcs), graph.seeds("id = '200'"), keep=None
        )
    assert sorted(row.hops + int(row.id) for row in actual_df.collect()) == [200] * 201
    assert executions.jobs(tag) <= 150


def test_long_path_contraction_job_count_is_bounded(spark, executions):
    graph = make_cross_partition_chain(spark, 1000)
    with executions.tagged() as tag:
        actual_df = connected_components(graph)
    assert actual_df.groupBy("component").count().collect() == [("0", 2001)]
    assert executions.jobs(tag) <= 150


def test_connected_components(example):
    expected = [
        (vertex, min(reached))
        for vertex, reached in example.reach(both_ways=True).items()
    ]
    actual_df = connected_components(example.graph).select("id", "component")
    assert sorted(actual_df.collect()) == sorted(expected)


def test_strong_components(example):
    reachable = example.reach()
    sccs = {
        v: [other for other in reachable[v] if v in reachable[other]]
        for v in example.ids
    }
    expected = [(v, min(scc), len(scc)) for v, scc in sccs.items() if len(scc) > 1]
    assert any(len({member[0] for member in scc}) > 1 for scc in sccs.values())
    assert sorted(strong_components(example.graph).collect()) == sorted(expected)

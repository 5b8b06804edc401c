"""Connected components by graph contraction, in a logarithmic number of rounds.

Each round ranks the vertices by hash. Every vertex selects its minimum-rank neighbour and is
relabelled as either that neighbour or the neighbour's own selection, whichever has the lower rank.
Stars and cliques collapse in one round, and any graph is expected to lose at least a quarter of its
vertices per round.
Based on Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codelattice.operators.keyed import broadcast_if_small, prepare_skew_join
from codelattice.sources.filesystem import Folder


def remap_column(
    df: DataFrame, column: str, mapping: DataFrame, max_rows: int
) -> DataFrame:
    """Replace a column's values using a lookup table, leaving unmatched values unchanged.

    ``mapping`` has two columns, the old value and the new value, and at most ``max_rows`` rows.
    """
    mapping = broadcast_if_small(mapping.toDF(column, "_new_name"), max_rows)
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_new_name", column)).select(df.columns)


def _contraction_mapping(
    edges: DataFrame, max_vertices: int, seed: int, scratch: Folder
) -> DataFrame:
    def rank(column: str):
        return F.xxhash64(F.lit(seed), column)

    adjacency = edges.selectExpr("stack(2, one, other, other, one) AS (id, neighbour)")
    min_neighbours = scratch.stage(
        adjacency.groupBy("id").agg(
            F.min_by("neighbour", rank("neighbour")).alias("near")
        )
    )
    candidates = remap_column(
        min_neighbours.withColumn("far", F.col("near")),
        "far",
        min_neighbours,
        max_vertices,
    )
    new_label = F.when(rank("near") <= rank("far"), F.col("near")).otherwise(
        F.col("far")
    )
    return candidates.select("id", new_label.alias("component"))


def linked_components(edges: DataFrame, scratch: Folder) -> tuple[DataFrame, int]:
    """Return ``id`` and ``component`` per non-isolated vertex, and an upper bound on the row count.

    ``edges`` has two id columns and is read twice, so it should be materialized. Edge direction,
    duplicates and self-loops are ignored. Each component is labelled with its smallest id.
    The result is staged in ``scratch``.
    """
    edges = edges.toDF("one", "other").filter("one != other")
    rounds = []
    while max_vertices := 2 * edges.count():
        mapping = _contraction_mapping(edges, max_vertices, len(rounds), scratch)
        rounds.append((mapping, max_vertices))
        for endpoint_col in edges.columns:
            edges = remap_column(edges, endpoint_col, mapping, max_vertices)
        canonical_edges = edges.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = scratch.stage(canonical_edges.filter("one != other").distinct())
    if not rounds:
        return edges.toDF("id", "component").limit(0), 0

    members, max_vertices = rounds.pop()
    for prev_mapping, prev_max_vertices in reversed(rounds):
        members = remap_column(prev_mapping, "component", members, max_vertices)
        max_vertices = prev_max_vertices
    min_ids = prepare_skew_join(members.groupBy("component").agg(F.min("id")))
    return (
        scratch.stage(remap_column(members, "component", min_ids, max_vertices)),
        max_vertices,
    )

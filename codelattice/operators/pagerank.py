"""PageRank using a fixed number of power iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codelattice.operators.keyed import broadcast_if_small, lookup_join
from codelattice.session import checkpoint, checkpoint_with_metrics
from codelattice.sources.tables import empty_dataframe


def page_rank(
    vertices: DataFrame, arcs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to vertices with unique ``id`` values. The scores sum to 1.

    A vertex divides its score among its successors, or among all vertices if it is dangling.
    The base score (teleport plus dangling mass) is the same for every vertex and can be derived
    from the total, so each iteration stores only the contributions received over arcs. These are
    summed map-side before the shuffle.
    """
    vertex_count = vertices.count()
    out_degrees = arcs.groupBy("source_id").agg(F.count("*").alias("degree"))
    links = checkpoint(
        lookup_join(arcs, out_degrees, "source_id").withColumnRenamed("source_id", "id")
    )
    base_score = 1 / max(vertex_count, 1)
    contributions = empty_dataframe(vertices.sparkSession, "id string, received double")

    def with_score(df: DataFrame) -> DataFrame:
        score = F.lit(base_score) + F.expr("coalesce(received, 0)")
        joined = df.join(broadcast_if_small(contributions, vertex_count), "id", "left")
        return joined.select(*df.columns, score.alias("score"))

    for _ in range(iterations if vertex_count else 0):
        by_target = with_score(links).groupBy(F.col("target_id").alias("id"))
        contributions = by_target.agg(
            F.expr(f"{damping}D * sum(score / degree) AS received")
        )
        contributions, total = checkpoint_with_metrics(contributions, "sum(received)")
        base_score = (1 - (total or 0)) / vertex_count
    return with_score(vertices)

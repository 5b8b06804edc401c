"""Unsupervised models of the stored graph: file clustering and function embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.model import FUNCTION_TYPES
from codelattice.operators.keyed import with_endpoint, with_endpoints
from codelattice.operators.latent_vectors import latent_vectors
from codelattice.operators.syntax import NODE_TYPES
from codelattice.plans.graph.structure import (
    LOCALITY_COLUMNS,
    nearest_functions,
    build_stored_graph,
)
from codelattice.session import checkpoint, checkpoint_with_count
from codelattice.sources.tables import read_edges, read_nodes

CLUSTERS = 8
EMBEDDING_SIZE = 32
NUM_PATTERN_FEATURES = 16_384

_SEED = 1
_FILES_PER_TASK = 200_000
# Number of hash buckets used during clustering for node types outside Python's grammar.
_SLOTS_FOR_OTHER_TYPES = 64
# Maximum number of base-36 digits in a 64-bit integer.
_KEY_DIGITS = 13


def _to_feature_vectors(entries: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Build dense ``features`` vectors from ``slot``/``value`` rows, at most ``size`` per key."""
    values = F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias(
        "values"
    )
    dense = F.expr(
        f"transform(sequence(0, {size - 1}), slot -> coalesce(values[slot], 0D))"
    )
    return (
        entries.groupBy(keys)
        .agg(values)
        .select(*keys, array_to_vector(dense).alias("features"))
    )


def _assign_clusters(frequencies: DataFrame, clusters: int) -> DataFrame:
    """Deterministically assign a k-means ``cluster_id`` to each ``file_path``."""
    num_known_types = len(NODE_TYPES)
    index_sql = f"""int(coalesce(nullif(array_position(array{NODE_TYPES}, type), 0) - 1,
                            {num_known_types} + pmod(hash(type), {_SLOTS_FOR_OTHER_TYPES}))) AS slot"""
    entries = frequencies.groupBy("file_path", F.expr(index_sql)).agg(
        F.sum("share").alias("value")
    )
    features = _to_feature_vectors(
        entries, ["file_path"], num_known_types + _SLOTS_FOR_OTHER_TYPES
    )
    features, num_files = checkpoint_with_count(features)
    if not num_files:
        return features.selectExpr("file_path", "0 AS cluster_id").limit(0)
    # Seeded sampling depends on row position, so partitioning and order must be deterministic.
    partitioned = features.repartition(
        clusters + num_files // _FILES_PER_TASK, "file_path"
    )
    # The default block solver fails if there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(
        k=clusters, seed=_SEED, tol=1e-3, solver="row", predictionCol="cluster_id"
    )
    return (
        kmeans.fit(partitioned.sortWithinPartitions("file_path"))
        .transform(features)
        .drop("features")
    )


def cluster_files_by_shape(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster files by node type distribution to identify similar files and outliers.

    ``distance`` is the Euclidean distance from a file's distribution to its cluster centroid.
    """
    nodes = read_nodes(spark, data_dir, "file_path", "type").dropna()
    counts = nodes.groupBy("file_path", "type").count()
    totals = counts.groupBy("file_path").agg(F.sum("count").alias("nodes"))
    frequencies = counts.join(totals, "file_path").withColumn(
        "share", F.expr("count / nodes")
    )
    frequencies = checkpoint(frequencies.drop("count"))

    assignments = _assign_clusters(frequencies, clusters)
    members = frequencies.join(assignments, "file_path")
    # Both broadcast tables have one row per cluster.
    centroids = checkpoint(
        members.groupBy("cluster_id", "type")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(assignments.groupBy("cluster_id").count()), "cluster_id")
        .selectExpr("cluster_id", "type", "total / count AS mean")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.expr("sum(mean * mean) AS norm")
    )
    # Types absent from a file contribute the centroid's squared norm minus its terms for the
    # types present.
    squared_distance_sql = "sum(pow(share - mean, 2)) + greatest(round(max(norm) - sum(mean * mean), 15), 0)"
    return (
        members.join(centroids, ["cluster_id", "type"])
        .join(F.broadcast(squared_norms), "cluster_id")
        .groupBy("file_path", "nodes", "cluster_id")
        .agg(F.expr(f"sqrt({squared_distance_sql}) AS distance"))
    )


def _edge_patterns() -> Column:
    """Return an edge's feature tokens: its source, edge and target types, and its callee if any."""
    type_pattern = F.concat_ws(" ", "source_type", "type", "target_type")
    return F.array_compact(
        F.array(type_pattern, F.expr("'calls ' || nullif(callee, '')"))
    )


def _with_short_keys(nodes: DataFrame) -> DataFrame:
    """Add a compact surrogate ``key`` to replace the node id in downstream joins.

    Function keys preserve id order because distance ties are broken by the smallest id.
    """
    is_function = F.coalesce(F.col("type").isin(*FUNCTION_TYPES), F.lit(False))
    base36_id = F.conv(F.monotonically_increasing_id(), 10, 36)
    function_key = F.concat(F.lit("f"), F.lpad(base36_id, _KEY_DIGITS, "0"))
    functions = nodes.filter(is_function).orderBy("id").withColumn("key", function_key)
    return checkpoint(
        functions.union(nodes.filter(~is_function).withColumn("key", base36_id))
    )


def function_embeddings(
    spark: SparkSession,
    data_dir: str,
    size: int = EMBEDDING_SIZE,
    width: int = NUM_PATTERN_FEATURES,
) -> DataFrame:
    """Learn a unit vector for each stored function, such that similar code has a large dot product.

    Each function is represented as a bag of patterns from the AST, CFG, DFG and CALL edges whose
    targets it encloses. Patterns are hashed into a sparse vector, weighted by TF-IDF and projected
    as in latent semantic analysis. ``edges`` is the number of edges used for each embedding.

    :param width: number of hash buckets for structural patterns. Callee names use a separate range
        of the same size, so they never collide with structural patterns.
    """
    nodes = _with_short_keys(
        read_nodes(spark, data_dir, "type", "name", *LOCALITY_COLUMNS)
    )
    edges = checkpoint(
        with_endpoints(read_edges(spark, data_dir, "type", "callee"), nodes).selectExpr(
            *("source_key AS source_id", "target_key AS target_id"),
            *("source_type", "target_type", "type", "callee"),
        )
    )
    nodes = nodes.withColumnRenamed("id", "stored_id").withColumnRenamed("key", "id")
    graph = build_stored_graph(
        nodes.select("id", "type", *LOCALITY_COLUMNS), edges.filter("type = 'AST'")
    )
    node_to_function = nearest_functions(graph).select("id", "function_id")
    functions = nodes.filter(F.col("type").isin(*FUNCTION_TYPES))
    patterns = (
        with_endpoint(edges, node_to_function, "target")
        .select(F.col("target_function_id").alias("id"), F.posexplode(_edge_patterns()))
        .union(functions.selectExpr("id", "-1", "type"))
    )
    feature_index = F.expr(
        f"pmod(hash(col), {width}) + if(pos = 1, {width}, 0) AS slot"
    )
    term_frequencies = checkpoint(
        patterns.groupBy("id", feature_index).agg(
            F.log1p(F.count("*")).alias("value"), F.expr("count_if(pos = 0) AS edges")
        )
    )
    return (
        functions.join(
            term_frequencies.groupBy("id").agg(F.sum("edges").alias("edges")), "id"
        )
        .join(latent_vectors(term_frequencies, 2 * width, size, _SEED), "id")
        .selectExpr("stored_id AS id", "file_path", "name", "edges", "embedding")
    )


def find_most_similar(
    embeddings: DataFrame, function_id: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` functions by cosine ``similarity`` to the given function."""
    query = embeddings.filter(F.col("id") == function_id).select("embedding").first()
    if query is None:
        raise KeyError(f"no function has the id {function_id}")
    products = F.zip_with("embedding", F.lit(query.embedding), lambda a, b: a * b)
    return (
        embeddings.filter(F.col("id") != function_id)
        .withColumn(
            "similarity", F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        )
        .drop("embedding")
        .orderBy(F.desc("similarity"), "id")
        .limit(count)
    )

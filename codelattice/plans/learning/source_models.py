"""Supervised models of source files: graph size regression and test code classification."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.text import sha256
from codelattice.operators.classification import python_files, source_files
from codelattice.operators.syntax import parse_syntax_nodes
from codelattice.session import checkpoint
from codelattice.sources.filesystem import Folder, resolve_output_folder
from codelattice.sources.snapshots import read_snapshot, save_model, write_snapshot
from codelattice.sources.tables import read_checkout

SIZE_MODEL_SCHEMA = "intercept double, per_byte double, per_line double"

_NUM_FEATURES = 2**14


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 25% holdout set by file path hash."""
    return F.substring(sha256("file_path"), 1, 1).isin(*"0123")


def fit_size_model(files: DataFrame) -> tuple[float | None, ...]:
    """Regress ``nodes`` on ``size_bytes`` and ``num_lines``, returning the intercept and slopes.

    All moments are computed in one aggregation. The normal equations are solved by least squares
    to handle constant or collinear features.
    """
    x1, x2, y = "size_bytes", "num_lines", "nodes"
    pairs = [(x1, x1), (x1, x2), (x1, y), (x1, x2), (x2, x2), (x2, y)]
    moments = files.agg(
        *map(F.avg, (x1, x2, y)), *(F.covar_pop(a, b) for a, b in pairs)
    ).first()
    if moments[0] is None:
        return None, None, None
    means = np.array(moments[:3])
    covariances = np.reshape(moments[3:], (2, 3))
    slopes = np.linalg.lstsq(covariances[:, :2], covariances[:, 2], rcond=1e-13)[0]
    return float(means[2] - means[:2] @ slopes), *slopes.tolist()


def predicted_nodes(model_dir: Folder) -> Column:
    """Load a size model as a column predicting node count from ``size_bytes`` and ``num_lines``."""
    intercept, per_byte, per_line = read_snapshot(
        model_dir, SIZE_MODEL_SCHEMA, "json"
    ).first()
    prediction = (
        F.col("size_bytes") * per_byte + F.col("num_lines") * per_line + intercept
    )
    return prediction.cast("double")


def predict_graph_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply a linear model of nodes per file for capacity planning before parsing."""
    sources = source_files(read_checkout(spark, data_dir))
    roots = parse_syntax_nodes(
        sources, "last_seq", per_file=["size_bytes", "num_lines"]
    ).filter("seq = 0")
    files = checkpoint(
        roots.withColumns({"nodes": F.expr("last_seq + 1L"), "held_out": is_held_out()})
    )
    model_dir = resolve_output_folder(spark, output_dir) / "graph_size_model"
    coefficients = fit_size_model(files.filter("NOT held_out"))
    model_df = spark.range(1, numPartitions=1).select(
        *(F.lit(c).cast("double") for c in coefficients)
    )
    write_snapshot(
        model_df.toDF("intercept", "per_byte", "per_line"), model_dir, "json"
    )
    return files.select(
        "file_path",
        "held_out",
        "nodes",
        predicted_nodes(model_dir).alias("predicted_nodes"),
    )


def extract_syntax_features(files: DataFrame, *keys: str) -> DataFrame:
    """Extract a bounded set of hashed syntax features, ``traits``, for each parsable file.

    Each feature pairs a node type with either its slot in the parent node or the first word of a
    defined, imported or called name. The file path is not used as a feature.
    """
    name_sql = "if(type IN ('Name', 'Attribute', 'arg'), NULL, coalesce(name, callee))"
    first_word = F.lower(F.regexp_extract(F.expr(name_sql), "[A-Za-z][a-z]*", 0))
    features = F.array(
        F.concat_ws(">", "slot", "type"), F.concat("type", F.lit(":"), first_word)
    )
    return (
        parse_syntax_nodes(files, "slot", "name", "callee", keys=["file_path", *keys])
        .withColumn("trait", F.explode(features))
        .filter("trait IS NOT NULL")
        .select(
            "file_path", *keys, F.pmod(F.hash("trait"), F.lit(2**20)).alias("trait")
        )
        .distinct()
        .groupBy("file_path", *keys)
        .agg(F.collect_list("trait").alias("traits"))
    )


def fit_test_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression of ``category`` on ``traits`` with balanced class weights."""
    num_tests, num_sources = examples.selectExpr(
        "count_if(category = 'test')", "count_if(category = 'source')"
    ).first()
    if not num_tests + num_sources:
        return None
    is_test = F.col("category") == "test"
    weight = F.when(is_test, max(num_sources, 1) / max(num_tests, 1)).otherwise(1.0)
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.01, standardization=False, maxIter=25
        ),
    ]
    labelled = examples.withColumns({"label": is_test.cast("double"), "weight": weight})
    return Pipeline(stages=stages).fit(labelled)


def learn_test_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a test code classifier using only syntax features, then score held-out files.

    A source file with a high ``test_score`` is probably a test that the path rules missed.
    """
    files = python_files(read_checkout(spark, data_dir)).filter(
        "category IN ('source', 'test')"
    )
    examples = checkpoint(extract_syntax_features(files, "category"))
    holdout = examples.filter(is_held_out())
    score = F.lit(0.0)
    if model := fit_test_classifier(examples.filter(~is_held_out())):
        save_model(model, resolve_output_folder(spark, output_dir) / "test_code_model")
        # Round to remove floating-point differences caused by task completion order.
        holdout = model.transform(holdout)
        score = F.round(vector_to_array("probability")[1], 6)
    scores = holdout.select("file_path", "category", score.alias("test_score"))
    return scores.withColumn(
        "predicted", F.expr("if(test_score >= 0.5, 'test', 'source')")
    )

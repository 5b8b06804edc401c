"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. SQL settings from the caller or cluster override the defaults."""
    conf = SparkConf().setAll([*_LAUNCH_SETTINGS.items(), *(settings or {}).items()])
    spark = SparkSession.builder.appName("codelattice").config(conf=conf).getOrCreate()
    defaults = dict(_SQL_DEFAULTS)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    original = {name: spark.conf.get(name, None) for name in settings}
    overrides = {
        name: value for name, value in settings.items() if value != original[name]
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original[name])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    return sql_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="codelattice-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/codelattice-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *aggregates: str) -> tuple:
    """Return the checkpointed DataFrame followed by SQL aggregates computed in the same pass."""
    observed = rows.observe("measures", *map(F.expr, aggregates))
    checkpointed = checkpoint(observed)
    # Avoid Observation, which breaks ML model serialization for the session in Spark 4.1.
    metrics = observed._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed, *map(metrics.get, range(len(aggregates)))


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its row count."""
    return checkpoint_with_metrics(rows, "count(*)")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(
    rows: DataFrame, key: Column | str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise skip the shuffle.

    A streaming DataFrame has no partition count, so pass a batch ``scan`` of the same files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if (scan or rows).rdd.getNumPartitions() >= cores
        else rows.repartition(cores, key)
    )

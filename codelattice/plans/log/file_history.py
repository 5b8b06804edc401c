"""Per-file processing history, derived from the metadata and error topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.times import micros_between, utc_date
from codelattice.model import ERRORS, LOG_ORDER, METADATA
from codelattice.operators.keyed import latest_per_key, lookup_join
from codelattice.operators.messages import select_events
from codelattice.operators.sequences import consecutive_runs
from codelattice.session import checkpoint
from codelattice.sources.tables import read_table


def _read_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the success and failure events that have a non-null ``time``."""
    fields = ("file_path", "processed_at", "occurred_at", "error_type")
    return (
        select_events(
            read_table(spark, data_dir, "topic_log"), [METADATA, ERRORS], *fields
        )
        .withColumn("succeeded", F.col("topic") == METADATA)
        .withColumn("time", F.expr("if(succeeded, processed_at, occurred_at)"))
        .filter("time IS NOT NULL")
        .select("file_path", "succeeded", "time", "error_type", *LOG_ORDER)
    )


def latest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's latest run status and its failure count since the last success."""
    outcomes = checkpoint(_read_run_outcomes(spark, data_dir))
    successes = (
        outcomes.filter("succeeded")
        .groupBy("file_path")
        .agg(F.max("time").alias("last_success"))
    )
    failures = lookup_join(
        outcomes.filter("NOT succeeded"), successes, "file_path", "left"
    )
    open_failures = F.expr(
        "count(DISTINCT if(time <= last_success, NULL, time)) AS open_failures"
    )
    last_failures = latest_per_key(
        failures, ["file_path"], ["time", *LOG_ORDER], open_failures
    )
    return successes.join(
        last_failures.drop("last_success"), "file_path", "full"
    ).selectExpr(
        "file_path",
        "if(open_failures > 0, 'FAILED', 'SUCCESS') AS status",
        "last_success",
        "time AS last_failure",
        "if(open_failures > 0, error_type, NULL) AS error_type",
        "coalesce(open_failures, 0) AS open_failures",
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each file's version history (SCD Type 2), which the store does not retain.

    A version is a series of consecutive runs with the same hash, so a revert is a new version.
    """
    fields = ("file_path", "processed_at", "sha256", "size_bytes", "num_lines")
    runs = (
        select_events(read_table(spark, data_dir, "topic_log"), [METADATA], *fields)
        .filter("processed_at IS NOT NULL AND sha256 IS NOT NULL")
        .select(*fields, *LOG_ORDER)
    )
    runs = latest_per_key(runs, ["file_path", "processed_at"], LOG_ORDER).select(
        *fields
    )
    return consecutive_runs(runs, ["file_path"], ["processed_at"], "sha256").selectExpr(
        "file_path",
        "int(run_no) AS version_no",
        "first.sha256",
        "first.processed_at AS valid_from",
        "next_first.processed_at AS valid_to",
        "length AS runs",
        "first.size_bytes",
        "first.num_lines",
        "bigint(first.num_lines) - previous_first.num_lines AS line_change",
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's periods of consecutive failures and how long its graph was stale."""
    outcomes = (
        _read_run_outcomes(spark, data_dir)
        .select("file_path", "time", "succeeded")
        .distinct()
    )
    return (
        consecutive_runs(outcomes, ["file_path"], ["time", "succeeded"], "succeeded")
        .filter("NOT first.succeeded")
        .withColumn("outage", micros_between("first.time", "next_first.time"))
        .selectExpr(
            "file_path",
            "first.time AS first_failure",
            "last.time AS last_failure",
            "length AS failures",
            "next_first.time AS recovered_at",
            "outage div 1000000 AS outage_seconds",
        )
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and affected files per day and error type, and report the top failing file."""
    fields = ("file_path", "occurred_at", "error_type")
    return (
        select_events(read_table(spark, data_dir, "topic_log"), [ERRORS], *fields)
        .select(*fields)
        .distinct()
        .groupBy(utc_date("occurred_at").alias("error_day"), "error_type", "file_path")
        .count()
        .groupBy("error_day", "error_type")
        .agg(
            F.expr("sum(count) AS failures"),
            F.expr("count(*) AS files"),
            F.expr("min_by(file_path, struct(-count, file_path)) AS top_file"),
            F.expr("max(count) AS top_file_failures"),
        )
    )

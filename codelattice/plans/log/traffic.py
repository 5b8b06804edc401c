"""Log traffic metrics for capacity planning, computed with map-side partial aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.functions.times import micros_between, utc_date
from codelattice.model import TOPICS
from codelattice.operators.keyed import lookup_join
from codelattice.operators.messages import select_events
from codelattice.sources.tables import read_payloads, read_table

# 2 ** 14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Limits the relative rank error of quantiles to 1 / 2000.
_QUANTILE_ACCURACY = 2000


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _SKETCH_BITS).alias(column)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys and files per topic and day; a null day marks the topic total.

    Far more deliveries than keys indicates mostly replayed traffic. Totals are computed by merging
    the daily HyperLogLog sketches, so the log is scanned only once.
    """
    daily_sketches = (
        read_table(spark, data_dir, "topic_log")
        .groupBy("topic", utc_date("logged_at").alias("log_day"))
        .agg(
            F.count("*").alias("deliveries"),
            _build_hll_sketch("msg_key"),
            _build_hll_sketch("origin_file"),
        )
    )
    return (
        daily_sketches.withColumn("log_day", F.expr("explode(array(log_day, NULL))"))
        .groupBy("topic", "log_day")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("msg_key")).alias("approx_keys"),
            F.hll_sketch_estimate(F.hll_union_agg("origin_file")).alias("approx_files"),
        )
    )


def approx_message_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size and delivery latency percentiles for tuning limits and timeouts."""
    return (
        select_events(read_payloads(spark, data_dir), TOPICS, "event_time")
        .select(
            "topic",
            F.octet_length("msg_value").cast("bigint").alias("payload_bytes"),
            micros_between("event_time", "logged_at").alias("delay_micros"),
        )
        .unpivot("topic", None, "measure", "value")
        .groupBy("topic", "measure")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("value").alias("max_value"),
        )
        .filter("n > 0")
        .selectExpr(
            "topic",
            "measure",
            "n",
            "min_value",
            "q[0] p50",
            "q[1] p90",
            "q[2] p99",
            "max_value",
        )
    )


def approx_hot_files(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the files that account for more than a given share of a topic's deliveries.

    Messages are clustered by file in the log, so partial counts are as compact as a sketch
    and the results are in fact exact.
    """
    file_counts = (
        read_table(spark, data_dir, "topic_log")
        .filter("origin_file IS NOT NULL")
        .groupBy("topic", "origin_file")
        .agg(F.count("*").alias("approx_rows"))
    )
    topic_counts = file_counts.groupBy("topic").agg(
        F.sum("approx_rows").alias("topic_rows")
    )
    is_hot = F.col("approx_rows") > F.col("topic_rows") * share
    return lookup_join(file_counts, topic_counts, "topic").filter(is_hot)

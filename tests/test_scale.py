"""Tests for query plan problems that would only surface on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from codelattice.catalog import JOBS
from codelattice.operators.keyed import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    latest_per_key,
    lookup_join,
)
from codelattice.plans.checkout import records
from codelattice.plans.log.file_history import error_summary
from tests.support.tables import parametrize_jobs, get_physical_plan


@pytest.fixture
def cluster(spark):
    """Return a session with low size thresholds and no auto-broadcast to simulate cluster scale."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def skewed(cluster):
    return cluster.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


@parametrize_jobs(*JOBS.values())
def test_jobs_avoid_cross_joins_and_row_at_a_time_python_udfs(result, executions):
    operators = executions.operators(result.tag)
    assert "Scan" in operators
    assert not operators & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize(
    ("extraction", "shuffles"),
    [
        (records.extract_nodes, 0),
        (records.file_metadata_records, 0),
        (records.tree_edges, 0),
        (records.call_edges, 0),
        (records.flow_edges, 1),
        (records.def_use_edges, 1),
        (records.all_edges, 1),
    ],
)
def test_extraction_parses_once_with_expected_shuffle_count(
    cluster, locate, extraction, shuffles
):
    plan = get_physical_plan(extraction(cluster, locate("sf0.01")))
    assert plan.count("MapInArrow") == plan.count("tryValidateUTF8String") == 1
    assert plan.count("Exchange") == shuffles
    assert not any("sha1" in line for line in plan.splitlines() if "Filter " in line)


def test_log_jobs_push_down_topic_filter_prune_columns_and_parse_once(spark, locate):
    plan = get_physical_plan(error_summary(spark, locate("sf0.01")))
    assert "EqualTo(topic,cpg-errors)" in plan
    assert "ReadSchema: struct<topic:string,msg_value:string>" in plan
    assert plan.count("from_json") == 1


def test_lookup_join_splits_skewed_partitions(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_latest_per_key_reduces_before_the_shuffle(skewed):
    for aggregates, partial_op in (
        ((), "Partial"),
        ((F.count("*"),), "partial_max_by"),
    ):
        plan = get_physical_plan(latest_per_key(skewed, ["key"], ["id"], *aggregates))
        assert partial_op in plan.partition("Exchange")[2]


def test_broadcast_if_small_respects_row_threshold(skewed):
    def is_broadcast(row_count):
        return "Broadcast" in get_physical_plan(
            skewed.join(broadcast_if_small(skewed, row_count), "id")
        )

    assert is_broadcast(MAX_BROADCAST_ROWS) and not is_broadcast(MAX_BROADCAST_ROWS + 1)

"""Tests for optimizations that limit disk usage and task memory on large checkouts."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from codelattice.model import EDGES, NODES, TOPICS
from codelattice.plans.code import flow
from codelattice.plans.learning import graph_models
from codelattice.sources.filesystem import Folder
from codelattice.sources.message_log import FolderLog
from codelattice.streaming.incremental import stream_incremental_parse
from tests.support.tables import at, get_physical_plan, write_checkout, write_tables


def make_synthetic_files(count):
    """Generate source files with 19 nodes and 30 edges each."""
    return {
        f"m{index}.py": "def f(a):\n x = a\n return g(x)\ny = 1"
        for index in range(count)
    }


def read_compression_codecs(folder):
    footers = map(pq.read_metadata, Path(folder.path).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_log_uses_zstd_and_preserves_message_order(spark, folder):
    topic_expr = f"if(id % 3 = 0, '{NODES}', '{EDGES}') AS topic"
    columns = ("string(id) AS msg_key", "'{}' AS msg_value", "'a.py' AS origin_file")
    FolderLog(folder).append(
        spark.range(90, numPartitions=1).selectExpr(topic_expr, *columns)
    )
    assert [int(row.msg_key) for row in FolderLog(folder).read().collect()] == list(
        range(90)
    )
    assert read_compression_codecs(folder) == {"ZSTD"}


@pytest.mark.parametrize("evaluation", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_offsets_are_assigned_in_input_order_without_a_sort(
    spark, tmp_path, evaluation
):
    plans, session = [], spark.newSession()
    session.conf.set("spark.sql.codegen.factoryMode", evaluation)

    class PlanRecordingLog(FolderLog):
        def add_segment(self, rows):
            plans.append(get_physical_plan(rows))
            super().add_segment(rows)

    topic_expr = f"array{TOPICS}[int(id % {len(TOPICS)})] AS topic"
    columns = ("string(id) AS msg_key", "'{}' AS msg_value", "'a.py' AS origin_file")
    log = PlanRecordingLog(Folder(session, str(tmp_path)))
    for start in (0, 600):
        log.append(
            session.range(start, start + 600, numPartitions=3).selectExpr(
                topic_expr, *columns
            )
        )
    offsets = defaultdict(list)
    for row in sorted(log.read().collect(), key=lambda row: int(row.msg_key)):
        offsets[row.topic, row.partition_id].append(row.msg_offset)
    assert (
        len(offsets) == len(TOPICS) * log.partitions
        and sum(map(len, offsets.values())) == 1200
    )
    assert all(sequence == list(range(len(sequence))) for sequence in offsets.values())
    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)


def make_edit_rows(files):
    return [
        {
            "edit_id": edit_id,
            "file_path": path,
            "content": text.encode(),
            "edited_at": at(),
        }
        for edit_id, (path, text) in enumerate(files.items())
    ]


def test_reaching_definitions_joins_uses_within_file_partitions(
    spark, executions, tmp_path
):
    data_dir = write_checkout(tmp_path, make_synthetic_files(4))
    with executions.tagged() as tag:
        links_df = flow.reaching_definitions(spark.newSession(), data_dir)
        actual = links_df.select("name", "definition_line", "use_line").collect()
    assert sorted(actual) == [("a", 1, 2)] * 4 + [("x", 2, 3)] * 4
    assert executions.shuffle_keys(tag) == {"path", "file_path", "flow_seq", "scope"}


def test_nearest_function_search_uses_short_order_preserving_keys(
    spark, tmp_path, monkeypatch
):
    def search_spy(graph, original_search=graph_models.nearest_functions):
        keys.extend(row.id for row in graph.vertices.collect())
        return original_search(graph)

    # Synthetic graph in which all functions are equidistant from one shared node.
    keys = []
    function_ids = [f"{index:040d}" for index in reversed(range(50))]
    nodes = [
        {"id": node_id, "type": "FunctionDef", "file_path": "a.py"}
        for node_id in function_ids
    ]
    nodes.append({"id": "shared", "type": None, "file_path": "a.py"})
    edges = [
        {"id": n, "source_id": n, "target_id": "shared", "type": "AST"}
        for n in function_ids
    ]
    monkeypatch.setattr(graph_models, "nearest_functions", search_spy)
    data_dir = write_tables(tmp_path, graph_nodes=nodes, graph_edges=edges)
    embeddings_df = graph_models.function_embeddings(spark, data_dir, size=2, width=8)
    assert dict(embeddings_df.select("id", "edges").collect()) == {
        node_id: len(edges) if node_id == min(function_ids) else 0
        for node_id in function_ids
    }
    assert len(set(keys)) == 51 and max(map(len, keys)) <= 14

"""Tests for ML models using exact solutions, held-out accuracy and expected invariants."""

import ast
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from codelattice.model import FUNCTION_TYPES
from codelattice.plans.learning import graph_models, source_models
from codelattice.sources.snapshots import get_current_path
from tests.support.brute_force import File, load_checkout, digest
from tests.support.tables import (
    assert_same_rows,
    collect,
    parametrize_jobs,
    select_columns,
    read_rows,
    write_checkout,
    write_tables,
)


def is_held_out(path):
    return digest(path)[0] in "0123"


def assert_least_squares(rows, files):
    expected = [
        {"file_path": f.path, "held_out": is_held_out(f.path), "nodes": len(f.nodes)}
        for f in files
    ]
    assert_same_rows(select_columns(rows, "file_path", "held_out", "nodes"), expected)
    predicted = {row["file_path"]: row["predicted_nodes"] for row in rows}
    if training_files := [file for file in files if not is_held_out(file.path)]:
        features = [[1, file.size, file.lf_lines] for file in training_files]
        weights = np.linalg.lstsq(
            features, [len(file.nodes) for file in training_files]
        )[0]
        for file in files if np.linalg.matrix_rank(features) == 3 else training_files:
            assert predicted[file.path] == pytest.approx(
                weights @ [1, file.size, file.lf_lines]
            )
    else:
        assert set(predicted.values()) <= {None}


@parametrize_jobs(source_models.predict_graph_size)
def test_size_model_matches_least_squares_fit(result):
    assert_least_squares(result.rows, load_checkout(result.data_dir).parsed)


@pytest.mark.parametrize("training_files", [0, 1, 6])
def test_size_model_handles_empty_or_rank_deficient_training_data(
    spark, tmp_path, training_files
):
    paths = sorted((f"{index}.py" for index in range(20)), key=is_held_out)
    files = {
        path: "x = 1\n" * n
        for n, path in enumerate(paths[:training_files] + paths[-2:])
    }
    data_dir = write_checkout(tmp_path, files)
    rows = collect(source_models.predict_graph_size(spark, data_dir))
    assert_least_squares(rows, load_checkout(data_dir).parsed)


def balanced_accuracy(rows):
    correct_by_category = defaultdict(list)
    for row in rows:
        correct_by_category[row["category"]].append(row["predicted"] == row["category"])
    return np.mean([np.mean(correct) for correct in correct_by_category.values()])


@parametrize_jobs(source_models.learn_test_code)
def test_only_held_out_files_are_scored(result):
    expected = [
        {"file_path": file.path, "category": file.category}
        for file in load_checkout(result.data_dir).python
        if file.category in ("source", "test")
        and not file.error_type
        and is_held_out(file.path)
    ]
    assert_same_rows(select_columns(result.rows, "file_path", "category"), expected)
    for row in result.rows:
        assert 0 <= row["test_score"] <= 1
        assert row["predicted"] == ("test" if row["test_score"] >= 0.5 else "source")
    if sum(row["category"] == "test" for row in result.rows) >= 10:
        assert balanced_accuracy(result.rows) >= 0.8


def test_classifier_detects_mislabeled_test_file_and_saves_model(
    spark, folder, tmp_path
):
    rng = Random(2)
    common = [
        "x = f(y)",
        "if x: pass",
        "for i in x: y += i",
        "y = [1, 2]",
        "with a as b: pass",
    ]

    def make_program(last_line):
        return "def f():\n" + "".join(
            f"    {line}\n" for line in [*rng.sample(common, 3), last_line]
        )

    files = {f"lib/{n}.py": make_program("return x") for n in range(300)}
    files |= {f"tests/{n}.py": make_program("assert x == 1") for n in range(60)}
    original_path = next(
        path for path in files if path.startswith("tests") and is_held_out(path)
    )
    mislabeled_path = next(
        filter(is_held_out, (f"lib/check_{n}.py" for n in range(50)))
    )
    data_dir = write_checkout(tmp_path, files | {mislabeled_path: files[original_path]})

    rows = collect(source_models.learn_test_code(spark, data_dir, folder.path))
    scores = {row["file_path"]: row["test_score"] for row in rows}
    assert balanced_accuracy(rows) > 0.95
    assert scores[mislabeled_path] == scores[original_path] > 0.5
    assert PipelineModel.load(get_current_path(folder / "test_code_model")).stages


@pytest.mark.parametrize("place", ["lib", "tests"])
def test_classifier_handles_single_class_training_data(spark, tmp_path, place):
    data_dir = write_checkout(
        tmp_path, {f"{place}/{n}.py": f"x = {n}" for n in range(12)}
    )
    assert (
        balanced_accuracy(collect(source_models.learn_test_code(spark, data_dir))) == 1
    )


@parametrize_jobs(graph_models.cluster_files_by_shape)
def test_clusters_are_compact_and_centroid_distances_are_exact(result):
    nodes = {
        row["id"]: row for row in read_rows(result.data_dir, "graph_nodes")
    }.values()
    type_counts = Counter((node["file_path"], node["type"]) for node in nodes)
    node_types = {kind for path, kind in type_counts if None not in (path, kind)}
    paths = [row["file_path"] for row in result.rows]
    assert sorted(paths) == sorted(
        {path for path, kind in type_counts if None not in (path, kind)}
    )
    if not paths:
        return

    counts = np.array(
        [[type_counts[path, kind] for kind in node_types] for path in paths]
    )
    features = counts / counts.sum(axis=1, keepdims=True)
    clusters = np.array([row["cluster_id"] for row in result.rows])
    centroids = {
        cluster: features[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assigned_dist = np.linalg.norm(
        features - [centroids[cluster] for cluster in clusters], axis=1
    )
    min_dist = np.min(
        [np.linalg.norm(features - c, axis=1) for c in centroids.values()], axis=0
    )

    assert set(centroids) <= set(range(8))
    assert [row["nodes"] for row in result.rows] == counts.sum(axis=1).tolist()
    assert [row["distance"] for row in result.rows] == pytest.approx(
        assigned_dist, abs=1e-9
    )
    assert len(set(zip(map(tuple, features), clusters))) == len(
        set(map(tuple, features))
    )
    assert np.mean(assigned_dist <= min_dist + 1e-12) >= 0.9
    assert (assigned_dist**2).sum() <= 0.75 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_clusters_do_not_depend_on_partitioning(spark, locate):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    expected, actual = (
        sorted(
            graph_models.cluster_files_by_shape(session, locate("sf0.01"))
            .select("file_path", "cluster_id")
            .collect()
        )
        for session in (spark, other_session)
    )
    assert expected == actual


@parametrize_jobs(graph_models.function_embeddings)
def test_every_function_has_a_unit_norm_embedding(result):
    nodes = read_rows(result.data_dir, "graph_nodes")
    function_ids = {node["id"] for node in nodes if node["type"] in FUNCTION_TYPES}
    assert sorted(row["id"] for row in result.rows) == sorted(function_ids)
    for row in result.rows:
        assert len(row["embedding"]) == graph_models.EMBEDDING_SIZE
        assert np.linalg.norm(row["embedding"]) == pytest.approx(1)


def test_most_similar_functions_share_a_template(spark, tmp_path):
    templates = {
        "total": "t = 0\n for i in a:\n  t += i * i\n return t",
        "load": "with open(a) as f:\n  return parse(f.read())",
        "guard": "if a is None or not a.ok:\n  raise ValueError('bad')",
        "table": "return {k: [v, 1] for k, v in a.items()}",
    }
    noise_statements = ["pass", "b = a", "log(a)", "a = a or 1", "del a.cache"]
    files = [
        File(f"{name}/{index}.py", f"def {name}(a):\n {noise}\n {body}\n".encode())
        for name, body in templates.items()
        for index, noise in enumerate(noise_statements)
    ]
    nodes = [
        {"id": node.id, "type": node.type, "name": node.name, "file_path": file.path}
        for file in files
        for node in file.nodes
    ]
    edges = [
        {
            "id": edge.id,
            "source_id": edge.source.id,
            "target_id": edge.target.id,
            "type": edge.type,
            "callee": edge.callee,
        }
        for file in files
        for edge in file.edges
    ]
    data_dir = write_tables(tmp_path, graph_nodes=nodes, graph_edges=edges)
    embeddings_df = spark.createDataFrame(
        graph_models.function_embeddings(spark, data_dir).toArrow()
    )
    for file in files[::3]:
        (function,) = file.find(ast.FunctionDef)
        similar_df = graph_models.find_most_similar(embeddings_df, function.id, count=4)
        assert [row.name for row in similar_df.collect()] == [function.name] * 4


def test_single_function_has_a_unit_norm_embedding(spark, tmp_path):
    data_dir = write_tables(tmp_path, graph_nodes=[{"id": "f", "type": "FunctionDef"}])
    (row,) = graph_models.function_embeddings(
        spark, data_dir, size=4, width=8
    ).collect()
    assert len(row.embedding) == 4 and np.linalg.norm(row.embedding) == pytest.approx(1)

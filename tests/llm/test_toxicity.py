"""Tests for the toxicity model: feature extraction, held-out accuracy and edge cases."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from codelattice.llm.toxicity import (
    TrainingSettings,
    toxicity_scores,
    train_toxicity_model,
    training_labels,
)
from codelattice.llm.toxicity_features import FEATURES, Lexicon, extract_text_features
from tests.llm.support import (
    generate_text,
    make_dataframe,
    collect_sorted_tuples,
    with_extra_columns,
)
from tests.support.tables import collect, read_rows

LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_extracts_features_from_synthetic_insults():
    texts = [
        "YOU id10t!!",
        "idiot one two three four five six you",
        "you",
        "idiot sooo",
        "",
    ]
    feature_matrix = extract_text_features(
        pa.array(texts), Lexicon(np.array([], np.int64), np.array([], np.float32))
    )
    features = dict(zip(FEATURES, feature_matrix.T.tolist()))
    assert features["insult_density"] == [1 / 2, 1 / 8, 0, 1 / 2, 0]
    assert features["abuse_near_second_person"] == [1 / 2, 0, 0, 0, 0]
    assert features["disguise_rate"] == [1, 0, 0, 0, 0]
    assert features["stretch_rate"] == [0, 0, 0, 1 / 2, 0]
    assert (features["capital_rate"][0], features["exclamation_rate"][0]) == (
        3 / 12,
        2 / 12,
    )
    assert not feature_matrix[-1].any()


def test_held_out_documents_are_excluded_from_training_and_scored_accurately(
    spark, corpus, texts
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(corpus, "labels")}
    train_ids = {row.doc_id for row in training_labels(spark, corpus).collect()}
    assert train_ids == {doc_id for doc_id in labels if not is_held_out(doc_id)}

    rows = collect(toxicity_scores(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["held_out"] == is_held_out(row["doc_id"])
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true = np.array([labels[row["doc_id"]] for row in held_out_rows])
    scores = np.array([row["score"] for row in held_out_rows])
    assert (
        2 * y_true[scores >= 0.5].sum() / (y_true.sum() + (scores >= 0.5).sum()) >= 0.8
    )
    assert np.mean((scores - y_true) ** 2) < y_true.var() / 2


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a synthetic language in which every insult starts with 'zorg'."""
    rng = Random(7)

    def generate_document(is_toxic):
        insults = (f"zorg{generate_text(rng, 1)}" for _ in range(2 * is_toxic))
        return " ".join([generate_text(rng, 30), *insults])

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    documents = [
        (doc_id, generate_document(is_toxic)) for doc_id, is_toxic in labels
    ] + [(300, None), (None, "x")]
    labels += [(0, 0), (1, 0), (2, None), (300, 0), (999, 1), (None, 1)]
    documents = with_extra_columns(
        make_dataframe(spark, documents + documents[:9]), "label fold features"
    )
    return train_toxicity_model(
        documents,
        make_dataframe(spark, labels, LABEL_SCHEMA),
        TrainingSettings(trees=5),
    )


def test_flags_unseen_stem_variants_and_preserves_columns_for_edge_case_rows(
    spark, model
):
    rng = Random(8)
    toxic_text = f"{generate_text(rng, 30)} Z0rgaz zorgix!"
    long_text = generate_text(rng, 100_000)
    rows = [
        (1, toxic_text),
        (1, toxic_text),
        (2, generate_text(rng, 30)),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    rows += [(6, long_text + " zorgix" * 7_000), (None, toxic_text)]
    scored_df = model.score(
        with_extra_columns(
            make_dataframe(spark, rows), "score features row probability a.b"
        )
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "features",
        "row",
        "probability",
        "a.b",
        "score",
    ]
    predictions = [
        (doc_id, score >= 0.5)
        for doc_id, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ]
    assert [doc_id for doc_id, is_toxic in predictions if is_toxic] == [None, 1, 1, 6]
    assert (
        len(predictions) == len(rows)
        and model.score(make_dataframe(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    documents_df = make_dataframe(spark, [(1, "a"), (2, "b")])
    model = train_toxicity_model(
        documents_df, make_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert collect_sorted_tuples(model.score(documents_df), "doc_id", "score") == [
        (1, score),
        (2, score),
    ]

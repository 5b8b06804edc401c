"""Tests that data mixing always keeps each source within one block of its target share."""

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from codelattice.llm.mixing import (
    count_scheduled_blocks,
    mix_sources,
    pfair_slots,
    source_mixture,
    tempered_weights,
)
from tests.llm.support import sort_by_id, make_dataframe, with_extra_columns

SOURCE_SCHEMA = {"doc_id": pa.int64(), "source": pa.string()}
WEIGHTS = {"hot": Fraction(1, 7), "small": Fraction(2, 7), "tiny": Fraction(4, 7)}
ROWS = [(n, "tiny" if n < 5 else "small" if n < 40 else "hot") for n in range(160)]


def compute_max_lag(sequence, weights):
    counts, lags = Counter(), [0]
    for step, name in enumerate(sequence, 1):
        counts[name] += 1
        lags += [
            abs(counts[source] - weight * step) for source, weight in weights.items()
        ]
    return max(lags)


@settings(deadline=None, max_examples=50)
@given(st.dictionaries(st.text("abc"), st.integers(1, 40), min_size=1, max_size=9))
def test_pfair_schedule_keeps_lag_below_one_block(shares):
    slots = sorted(
        (slot, name)
        for name, source_slots in pfair_slots(shares).items()
        for slot in source_slots
    )
    weights = {name: Fraction(share, len(slots)) for name, share in shares.items()}
    assert [slot for slot, _ in slots] == list(range(sum(shares.values())))
    assert compute_max_lag([name for _, name in slots] * 2, weights) < 1


@settings(deadline=None, max_examples=100)
@given(st.dictionaries(st.text("abc"), st.integers(1, 40), min_size=1, max_size=9))
def test_schedule_resumes_from_any_slot(shares):
    schedule = pfair_slots(shares)
    for start in range(sum(shares.values()) + 1):
        block_counts = {
            name: sum(slot < start for slot in source_slots)
            for name, source_slots in schedule.items()
        }
        assert count_scheduled_blocks(shares, start) == block_counts
        assert pfair_slots(shares, block_counts) == {
            name: schedule[name][block_counts[name] :] for name in schedule
        }


def test_long_mixture_tracks_exact_weights_including_rare_source(spark):
    weights = {"hot": 700_003, "small": 299_995, "tiny": 2}
    mixture_df = mix_sources(
        make_dataframe(spark, ROWS, SOURCE_SCHEMA), weights, block_size=1, slots=200_000
    )
    table = mixture_df.select("slot", "source").toArrow().sort_by("slot")
    assert table["slot"].to_pylist() == list(range(200_000))
    normalized_weights = {name: weight / 1_000_000 for name, weight in weights.items()}
    assert compute_max_lag(table["source"].to_pylist(), normalized_weights) < 1


def test_schedules_all_sources_at_high_cardinality(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(id) AS source"
    )
    table = mix_sources(documents_df, block_size=1).toArrow()
    for column in "doc_id", "position":
        assert sorted(table[column].to_pylist()) == list(range(60_000))


def test_mixture_is_fair_complete_and_independent_of_partitioning(spark):
    rows = sort_by_id(
        mix_sources(make_dataframe(spark, ROWS, SOURCE_SCHEMA), WEIGHTS, block_size=3),
        "position",
    )
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert compute_max_lag([row["source"] for row in rows[::3]], WEIGHTS) < 1
    assert compute_max_lag([row["source"] for row in rows], WEIGHTS) < 3
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert sorted(row["doc_id"] for row in rows if row["epoch"] == 0) == list(
        range(160)
    )
    assert not any(row["epoch"] for row in rows if row["source"] == "hot")

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    prefix_df = mix_sources(
        make_dataframe(other_session, ROWS[::-1], SOURCE_SCHEMA, 5),
        WEIGHTS,
        block_size=3,
        slots=20,
    )
    assert sort_by_id(prefix_df, "position") == rows[:60]


def test_supports_block_size_in_tokens(spark):
    size_col = F.expr("if(source = 'hot', 10, nullif(doc_id % 3, 0))")
    rows = sort_by_id(
        mix_sources(
            make_dataframe(spark, ROWS, SOURCE_SCHEMA), WEIGHTS, 20, size_col, slots=70
        ),
        "position",
    )
    token_counts = Counter()
    for row in rows:
        token_counts[row["source"]] += (
            10 if row["source"] == "hot" else row["doc_id"] % 3 or 1
        )
    assert token_counts == pytest.approx(
        {name: 1400 * w for name, w in WEIGHTS.items()}, abs=1
    )


def test_sample_corpus_mixture_is_complete_and_fair(spark, corpus, texts):
    rows = sort_by_id(source_mixture(spark, corpus), "position")
    weights = {row["source"]: row["weight"] for row in rows}
    assert {row["doc_id"] for row in rows} == set(texts)
    assert sum(weights.values()) == pytest.approx(1)
    assert compute_max_lag([row["source"] for row in rows[::8]], weights) < 1


def test_tempered_weights_cap_upsampling_of_small_sources():
    assert tempered_weights({"a": 10_000, "b": 2_500, "c": 1}) == {
        "a": 1,
        "b": 0.5,
        "c": 0.0004,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "unweighted"),
        (None, "a"),
        (5, "zero"),
    ]
    documents_df = with_extra_columns(
        make_dataframe(spark, rows, SOURCE_SCHEMA), "slot row size stream offset a.b"
    )
    documents_df = documents_df.withColumn(
        "text", F.expr("if(doc_id = 1, repeat('x', 3000000), NULL)")
    )
    weights = {"": 1, "a": 1, "absent": 5, "zero": 0}
    result_rows = sort_by_id(
        mix_sources(documents_df, weights, block_size=1), "position"
    )
    assert [row["source"] == "a" for row in result_rows] == [False, True, False]
    assert sorted(row["doc_id"] for row in result_rows) == [1, 2, 3]
    assert all(
        row["weight"] == 0.5 and row["size"] == row["a.b"] == "extra"
        for row in result_rows
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_dataframe(spark, [], SOURCE_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(make_dataframe(spark, ROWS, SOURCE_SCHEMA), {"hot": -1})

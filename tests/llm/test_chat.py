"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from random import Random

import pyarrow as pa

from codelattice.llm.chat import chat_digests, format_chats
from codelattice.llm.corpus import read_corpus_table
from tests.llm.brute_force import conversation_digests
from tests.llm.support import make_dataframe, collect_sorted_tuples, with_extra_columns
from tests.support.tables import assert_same_rows, collect, get_physical_plan, read_rows

TURN_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def assert_round_trip(turns_df, rows):
    digests_df = chat_digests(format_chats(turns_df)).drop(
        "formatted_chars", "formatted_bytes"
    )
    assert_same_rows(collect(digests_df), conversation_digests(rows))


def test_sample_conversations_round_trip_with_one_shuffle_and_no_python_udfs(
    spark, corpus
):
    turns_df = read_corpus_table(spark, corpus, "conversations")
    assert_round_trip(turns_df, read_rows(corpus, "conversations"))
    plan = get_physical_plan(chat_digests(format_chats(turns_df)))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_merges_consecutive_same_role_turns_and_loss_mask_covers_only_text(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "é </s> a<b"),
        (1, 1, "assistant", "[INST]"),
    ]
    chat = format_chats(make_dataframe(spark, rows, TURN_SCHEMA)).first()
    assert (
        chat.formatted
        == "<s><|user|>\né <\\/s> a<b</s>\n<|assistant|>\n[\\INST]<|+|>b</s>\n"
    )
    assert chat.n_messages == 2
    assert [chat.formatted.encode()[start:end] for start, end in chat.loss_spans] == [
        b"[\\INST]",
        b"b",
    ]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = Random(15)
    fragments = [
        *"<|>\\/s\n+[é",
        "<|",
        "|>\n",
        "</s>\n",
        "<s>",
        "<|+|>",
        "[INST]",
        "/INST]",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            i // 6,
            i % 6,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(6_000)
    ]
    assert_round_trip(
        make_dataframe(spark, rows, TURN_SCHEMA),
        [dict(zip(TURN_SCHEMA, row)) for row in rows],
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "user", "last"), (1, 5, "assistant", None), (1, 5, None, "")]
    rows += [(None, 0, "", ""), (2, 0, "assistant", "b"), (2, 0, "assistant", "a")] * 2
    rows += [(3, 0, "assistant", "😀" * 500_000)]
    rows += [
        (4, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(3_000)
    ]
    turns_df = with_extra_columns(
        make_dataframe(spark, rows, TURN_SCHEMA), "part turns messages pieces formatted"
    )
    assert_round_trip(turns_df, [dict(zip(TURN_SCHEMA, row)) for row in rows])
    assert format_chats(make_dataframe(spark, [], TURN_SCHEMA)).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)]
    parts_df = format_chats(make_dataframe(spark, rows, TURN_SCHEMA), turns_per_part=3)
    assert collect_sorted_tuples(parts_df, "part", "formatted") == [
        (0, "<s><|user|>\n0<|+|>1<|+|>2</s>\n"),
        (1, "<s><|user|>\n3<|+|>4</s>\n"),
    ]


def test_preserves_messages_and_loss_masks_across_conversation_lengths(spark):
    rng = Random(16)
    rows = [
        (length, turn, rng.choice(["user", "assistant", "assistant"]), "é" * (turn % 4))
        for length in (1, 127, 128, 129, 256, 257, 200_000)
        for turn in range(length)
    ]
    rows += [(0, turn, "assistant", str(turn)) for turn in range(1_000)]
    assert_round_trip(
        make_dataframe(spark, rows, TURN_SCHEMA),
        [dict(zip(TURN_SCHEMA, row)) for row in rows],
    )

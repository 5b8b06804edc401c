"""Format conversations as training texts with a loss mask, using only Spark expressions.

    <s><|user|>
    first text<|+|>second text of the same role</s>
    <|assistant|>
    answer</s>

Consecutive turns with the same role are merged into one message, with a separator between their
texts. In texts and roles, anything resembling a control token of this template or the ``[INST]``
template is escaped with a backslash after its first character, as is anything that already looks
escaped. This prevents turn injection, leaves all other text unchanged, and lets the turns
round-trip losslessly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codelattice.llm.corpus import sanitize_text

# Control tokens of the chat template.
BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
JOINT = "<|+|>"
END = "</s>\n"

# Matches a control token's first character, allowing backslashes before the rest of the token.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\|(?=\\*+>)|\[(?=\\*+/?INST\]))"

# Appending to an array copies it, so aggregations that build arrays run in chunks of this size.
_CHUNK_SIZE = 128


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def _chunked_indexes(items: Column) -> Column:
    """Split the indexes of a non-empty array into chunks."""

    def build_chunk(start: Column) -> Column:
        return F.sequence(start, F.least(start + _CHUNK_SIZE, F.size(items)) - 1)

    return F.transform(
        F.sequence(F.lit(0), F.size(items) - 1, F.lit(_CHUNK_SIZE)), build_chunk
    )


def _message_bounds(turns: Column) -> Column:
    """Return the index of each turn where the role changes, followed by the number of turns."""

    def append_boundary(acc: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index + 1).role.eqNullSafe(turns[index].role)
        return F.when(is_same_role, acc).otherwise(F.concat(acc, F.array(index + 1)))

    def find_boundaries(indexes: Column) -> Column:
        return F.aggregate(indexes, F.array().cast("array<int>"), append_boundary)

    return F.concat(
        F.array(F.lit(0)),
        F.flatten(F.transform(_chunked_indexes(turns), find_boundaries)),
    )


def _merge_turns(turns: Column, bounds: Column) -> Column:
    """Merge consecutive turns with the same role into structs of ``role`` and ``texts``."""

    def build_message(stop: Column, message_index: Column) -> Column:
        # Inside a lambda, ``slice`` would copy all turns for every message.
        texts = F.transform(
            F.sequence(bounds[message_index], stop - 1), lambda i: turns[i].text
        )
        return F.struct(turns[stop - 1].role.alias("role"), texts.alias("texts"))

    return F.transform(F.slice(bounds, 2, F.size(bounds)), build_message)


def _pieces(message: Column, trained_role: str) -> Column:
    """Return one segment per text in a message, with its template prefix and suffix."""
    role_header = F.concat(F.lit(ROLE_OPEN), message.role, F.lit(ROLE_CLOSE))

    def build_segment(text: Column, index: Column) -> Column:
        return F.struct(
            F.when(index == 0, role_header).otherwise(JOINT).alias("before"),
            text.alias("text"),
            F.when(index == F.size(message.texts) - 1, END)
            .otherwise("")
            .alias("after"),
            (message.role == escape_control_tokens(F.lit(trained_role))).alias(
                "trained"
            ),
        )

    return F.transform(message.texts, build_segment)


def _render_segment(piece: Column) -> Column:
    return F.concat(piece.before, piece.text, piece.after)


def _map_with_offsets(
    items: Column,
    start_offset: Column,
    size_fn: Callable[[Column], Column],
    map_fn: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``map_fn`` to each item and its cumulative offset, starting at ``start_offset``."""

    def append_offset(offsets: Column, item: Column) -> Column:
        return F.concat(offsets, F.array(F.element_at(offsets, -1) + size_fn(item)))

    def map_items(offsets: Column) -> Column:
        return F.transform(items, lambda item, index: map_fn(item, offsets[index]))

    return F.aggregate(items, F.array(start_offset), append_offset, map_items)


def _loss_spans(segments: Column) -> Column:
    def segment_size(index: Column) -> Column:
        return sum(
            F.octet_length(segments[index][field])
            for field in ("before", "text", "after")
        )

    def chunk_size(indexes: Column) -> Column:
        return F.aggregate(
            indexes, F.lit(0), lambda acc, index: acc + segment_size(index)
        )

    def build_span(index: Column, offset: Column) -> Column:
        segment = segments[index]
        start = offset + F.octet_length(segment.before)
        stop = start + F.octet_length(segment.text)
        return F.when(
            segment.trained, F.struct(start.alias("start"), stop.alias("stop"))
        )

    def build_spans(indexes: Column, offset: Column) -> Column:
        return _map_with_offsets(indexes, offset, segment_size, build_span)

    chunk_spans = _map_with_offsets(
        _chunked_indexes(segments), F.lit(len(BEGIN)), chunk_size, build_spans
    )
    return F.array_compact(F.flatten(chunk_spans))


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``part``, ``n_messages``, ``formatted`` and ``loss_spans``. The spans are
    UTF-8 byte ranges (0-based, ``stop`` exclusive) covering exactly the trained role's texts.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, rows with a null id form one conversation, other columns are
    ignored, and empty input produces empty output.

    :param turns_per_part: split conversations into one ``part`` per this many turn numbers. This
        bounds the size of each formatted text, a single value that must fit in one task's memory.
        If unset, ``part`` is 0.
    """
    part = (
        F.lit(0) if turns_per_part is None else F.floor(F.col("turn") / turns_per_part)
    )
    sortable_turn = F.struct(
        F.isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            escape_control_tokens(turn.role).alias("role"),
            escape_control_tokens(turn.text).alias("text"),
        )

    segments = F.flatten(
        F.transform("messages", lambda message: _pieces(message, trained_role))
    )
    formatted = F.concat(
        F.lit(BEGIN), F.array_join(F.transform("pieces", _render_segment), "")
    )
    return (
        turns.groupBy("conv_id", part.cast("bigint").alias("part"))
        .agg(
            F.transform(F.sort_array(F.collect_list(sortable_turn)), escape_turn).alias(
                "turns"
            )
        )
        .withColumn("bounds", _message_bounds(F.col("turns")))
        .withColumn("messages", _merge_turns(F.col("turns"), F.col("bounds")))
        .withColumn("pieces", segments)
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            formatted.alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def _split_literal(text: Column, delimiter: str, limit: int = -1) -> Column:
    return F.split(text, rf"\Q{delimiter}\E", limit)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text back into the ``role`` and ``text`` of each turn."""

    def parse_message(parts: Column) -> Column:
        role = unescape_control_tokens(
            F.substr(parts[0], F.lit(len(ROLE_OPEN) + 1))
        ).alias("role")
        texts = _split_literal(parts[1], JOINT)
        return F.transform(
            texts,
            lambda text: F.struct(role, unescape_control_tokens(text).alias("text")),
        )

    messages = F.array_remove(
        _split_literal(F.substr(formatted, F.lit(len(BEGIN) + 1)), END), ""
    )
    message_parts = F.transform(
        messages, lambda message: _split_literal(message, ROLE_CLOSE, 2)
    )
    return F.flatten(F.transform(message_parts, parse_message))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated in order."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape_control_tokens(
                F.substr(data, span.start + 1, span.stop - span.start).cast("string")
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Bind the bytes to a lambda variable, since each reference to a binary column would copy them.
    return F.transform(F.array(formatted.cast("binary")), concat_spans)[0]


def chat_digests(chats: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and hash its turns and the text in its loss spans.

    Compare these with digests of the input to verify that formatting lost and added nothing.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    return (
        chats.withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("loss", masked_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
                "turns_sha256"
            ),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
            F.octet_length("formatted").cast("bigint").alias("formatted_bytes"),
            "n_messages",
        )
    )

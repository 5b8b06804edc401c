"""Serialize records to keyed JSON messages and deserialize messages to typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codelattice.functions.evaluation import evaluate_once
from codelattice.functions.json_values import cast_variant, with_json_object
from codelattice.functions.times import format_iso
from codelattice.model import (
    EDGES,
    IDENTIFYING_FIELDS,
    NODES,
    PAYLOAD_FIELDS,
    PROPERTY_KEYS,
    TOPICS,
)

_FIELD_TYPES = {
    name: dtype for fields in PAYLOAD_FIELDS.values() for name, dtype in fields.items()
}


def _field(name: str) -> Column:
    if name in PROPERTY_KEYS:
        variant = F.try_variant_get(
            "_payload.properties", f"$.{PROPERTY_KEYS[name]}", "variant"
        )
    else:
        variant = F.col(f"_payload.{name}")
    return cast_variant(variant, _FIELD_TYPES[name]).alias(name)


def _topic_event_predicate(topic: str) -> str:
    not_null_checks = (
        f"_fields.{name} IS NOT NULL" for name in IDENTIFYING_FIELDS[topic]
    )
    return " AND ".join([f"topic = '{topic}'", *not_null_checks])


def decode(
    log: DataFrame, fields: Sequence[str], topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Add ``problem`` and the given payload fields to every row of a log.

    ``problem`` is null for a valid event in one of the topics. Otherwise it is 'no_value',
    'not_object' or 'unidentified', and all fields are null. A field that is missing or does not
    match its declared JSON type is null without affecting the others.
    """
    identifying_fields = [
        name for topic in topics for name in IDENTIFYING_FIELDS[topic]
    ]
    fields_to_parse = dict.fromkeys((*fields, *identifying_fields))
    json_keys = sorted(
        {"properties" if name in PROPERTY_KEYS else name for name in fields_to_parse}
    )
    is_identified = " OR ".join(map(_topic_event_predicate, topics))
    problem_expr = f"""
        CASE WHEN msg_value IS NULL THEN 'no_value'
             WHEN _payload IS NULL THEN 'not_object'
             WHEN NOT ({is_identified}) THEN 'unidentified' END
    """
    field_exprs = (
        f"if(problem IS NULL, _fields.{n}, NULL) AS {n}" for n in dict.fromkeys(fields)
    )
    return (
        with_json_object(log, F.col("msg_value"), json_keys, "_payload")
        .withColumn("_fields", evaluate_once(F.struct(*map(_field, fields_to_parse))))
        .withColumn("problem", evaluate_once(F.expr(problem_expr)))
        .select(*log.columns, "problem", *map(F.expr, field_exprs))
    )


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the large ``msg_value`` on valid rows. Invalid rows keep it for quarantine."""
    return decoded.withColumn(
        "msg_value", F.expr("if(problem IS NULL, NULL, msg_value)")
    )


def select_events(log: DataFrame, topics: Sequence[str], *fields: str) -> DataFrame:
    """Return the valid events in the given topics, with the requested payload fields."""
    topic_messages = log.filter(F.col("topic").isin(*topics))
    return (
        decode(topic_messages, fields, topics).filter("problem IS NULL").drop("problem")
    )


def node_properties(include_name: Column, const_value: Column) -> Column:
    """Build a node's properties map from its name or else its constant value; empty if neither."""
    return (
        F.when(include_name, F.expr("map('name', name)"))
        .when(const_value.isNotNull(), F.create_map(F.lit("value"), const_value))
        .otherwise(F.expr("cast(map() AS map<string, string>)"))
    )


def payload(topic: str, columns: Sequence[str]) -> Column:
    """Serialize the topic's fields that appear in ``columns`` to JSON, including nulls.

    Node records supply their own ``properties``; an edge gets them only if it has a callee.
    """
    fields = [
        format_iso(name).alias(name) if dtype == "timestamp" else name
        for name, dtype in PAYLOAD_FIELDS[topic].items()
        if name in columns and name not in PROPERTY_KEYS
    ]

    def serialize(*extra_fields: Column | str) -> Column:
        return F.to_json(
            F.struct(*fields, *extra_fields), {"ignoreNullFields": "false"}
        )

    if topic == NODES:
        return serialize("properties")
    if topic == EDGES:
        with_callee = serialize(F.struct("callee").alias("properties"))
        return F.when(F.col("callee").isNotNull(), with_callee).otherwise(serialize())
    return serialize()


def to_messages(
    records: DataFrame, topic: Column, value: Column, origin_file: Column
) -> DataFrame:
    """Convert records to ``topic, msg_key, msg_value, origin_file`` rows, keyed by ``id``."""
    messages = records.select(topic, "id", value, origin_file)
    return messages.toDF("topic", "msg_key", "msg_value", "origin_file")


def encode(records: DataFrame, topic: str, origin_file: Column) -> DataFrame:
    """Encode records as JSON messages for a single topic."""
    return to_messages(
        records, F.lit(topic), payload(topic, records.columns), origin_file
    )

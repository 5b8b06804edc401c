"""Strict JSON parsing on top of Spark's lenient parser."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codelattice.functions.evaluation import evaluate_once
from codelattice.functions.times import parse_iso

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def with_json_object(
    df: DataFrame, text: Column, fields: Iterable[str], name: str
) -> DataFrame:
    """Add a struct of the given fields as variants; null unless the text is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose second element must parse as a sentinel. The sentinel holds the
    text's own checksum, so the input cannot spoof it.
    """
    checksum = F.md5(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), F.col("_seal"), F.lit('"}]')
    )
    fields_ddl = ", ".join([*(f"{field} variant" for field in fields), "_seal string"])
    is_valid = "size(_items) = 2 AND get(_items, 1)._seal = _seal"
    return (
        df.withColumn("_seal", checksum)
        .withColumn(
            "_items",
            evaluate_once(
                F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STRICT_JSON)
            ),
        )
        .withColumn(name, F.expr(f"CASE WHEN {is_valid} THEN _items[0] END"))
        .drop("_seal", "_items")
    )


def is_present(value: Column) -> Column:
    """Return whether a field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to 'string', 'timestamp', 'int' or 'bigint'; null on a JSON type mismatch."""
    if data_type == "timestamp":
        return parse_iso(value.try_cast("string"))
    json_type = "STRING" if data_type == "string" else "BIGINT"
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(data_type))

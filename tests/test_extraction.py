"""Extraction tests: manually verified programs, edge-case files and invalid graph rejection."""

import json
import logging

import pytest
from pyspark.sql import functions as F
from codelattice.operators.syntax import parse_syntax_nodes
from tests.support.tables import at

DECORATED_SOURCE = """\
@deco(1)
def h(q):
    for i in q:
        s, [t, u] = i
        o.m(s)
    n: int = t
    n += u
    return n
z = h(z)
"""


def make_files_df(spark, **sources):
    rows = [(f"{name}.py", text, len(text)) for name, text in sources.items()]
    return spark.createDataFrame(
        rows, "file_path string, text string, size_bytes bigint"
    )


def test_parse_error_quotes_input_text_not_local_file_with_same_name(spark, tmp_path):
    (tmp_path / "twin.py").write_text("on_the_executor = 1\n")
    failure = parse_syntax_nodes(
        make_files_df(spark, **{f"{tmp_path}/twin": "a b"}), failures=True
    ).first()
    assert "twin.py" in failure.error_message and "a b" in failure.stack_trace
    assert "on_the_executor" not in failure.stack_trace


def test_converts_large_integer_constants_to_strings(spark):
    nodes_df = parse_syntax_nodes(make_files_df(spark, a=hex(10**5000)), "const_value")
    assert nodes_df.filter("type = 'Constant'").first().const_value == "1" + "0" * 5000


BAD_FILE_FILTER_PREFIX = "file_path = 'bad.py' AND type ="
CORRUPTIONS = {
    "repeated node": lambda df: df.union(
        df.filter(f"{BAD_FILE_FILTER_PREFIX} 'Constant'")
    ),
    "repeated edge": lambda df: df.union(df.filter(f"{BAD_FILE_FILTER_PREFIX} 'CFG'")),
    "lost node": lambda df: df.filter(
        f"({BAD_FILE_FILTER_PREFIX} 'Constant') IS NOT TRUE"
    ),
}


def corrupt_bad_file(column, value):
    corrupted_col = F.expr(f"if(file_path = 'bad.py', {value}, {column})")
    return lambda df: df.withColumn(column, corrupted_col)

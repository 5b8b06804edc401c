"""Test helpers for writing input tables and for reading and comparing rows."""

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from codelattice.session import build_session
from codelattice.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_data_dir(name):
    """Return the directory of a sample dataset, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def start_test_session(settings=None):
    """Start a local session in a time zone with a half-hour UTC offset and a March DST change."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Short jobs finish faster without the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            **(settings or {}),
        }
    )


def parametrize_jobs(*jobs):
    """Parametrize a test to run on the ``result`` of each job for each dataset."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def at(seconds=0.0, days=0):
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=days, seconds=seconds)


def iso(time):
    return time.astimezone(UTC).isoformat().replace("+00:00", "Z")


def make_message(topic, offset, payload, partition=0, origin=None, logged_at=None):
    """Build a ``topic_log`` row. Dict payloads are serialized to JSON; others are used as is."""
    is_record = isinstance(payload, dict)
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "msg_key": payload.get("id") if is_record else None,
        "msg_value": json.dumps(payload, default=iso) if is_record else payload,
        "origin_file": origin,
        "logged_at": logged_at or at(),
    }


def make_arrow_table(name, rows):
    fields = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables from lists of dicts; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_checkout(data_dir: Path, files: dict[str, str]) -> str:
    rows = [{"path": path, "content": text.encode()} for path, text in files.items()]
    return write_tables(data_dir, repo_files=rows)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_output_rows(output_dir: Path):
    """Read the rows of the latest version of a Parquet output, with timestamps in UTC."""
    table = pq.read_table(max(output_dir.glob("v*")), coerce_int96_timestamp_unit="us")
    fields = [
        (
            field.with_type(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect(df):
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the physical plan as text; for a collected DataFrame, the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def query_duckdb(data_dir, query, tables=SCHEMAS):
    """Run SQL in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query)).to_pylist()


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""

    def to_multiset(rows):
        return Counter(tuple(sorted(row.items())) for row in rows)

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {sorted(extra, key=str)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=str)[:2]}"
    )

"""Test that approximate distinct counts and quantiles stay within their error bounds."""

from bisect import bisect_left, bisect_right

from codelattice.plans.log import traffic
from codelattice.sql import expand_sql
from tests.support.tables import parametrize_jobs, query_duckdb

EXACT_COUNTS_SQL = """
    SELECT topic, make_timestamp(epoch_us(logged_at))::DATE AS log_day, count(*) AS deliveries,
        count(DISTINCT msg_key) AS keys, count(DISTINCT origin_file) AS files
    FROM topic_log
    GROUP BY topic, ROLLUP (log_day)
"""

SORTED_MEASURES_SQL = """
    SELECT topic, measure, list(value ORDER BY value) AS ordered
    FROM (
        UNPIVOT (
            SELECT topic, strlen(msg_value) AS payload_bytes,
                epoch_us(logged_at) - epoch_us(event_time) AS delay_micros
            FROM ({{operators/decoded_deliveries.sql}}) WHERE problem IS NULL
        ) ON payload_bytes, delay_micros INTO NAME measure VALUE value
    )
    GROUP BY topic, measure
"""


@parametrize_jobs(traffic.approx_distinct_keys)
def test_distinct_counts_are_within_five_percent(result):
    exact = {
        (row["topic"], row["log_day"]): row
        for row in query_duckdb(result.data_dir, EXACT_COUNTS_SQL)
    }
    for row in result.rows:
        expected = exact.pop((row["topic"], row["log_day"]))
        assert row["deliveries"] == expected["deliveries"]
        for name in ("keys", "files"):
            tolerance = max(0.05 * expected[name], 2) if expected[name] else 0
            assert abs(row[f"approx_{name}"] - expected[name]) <= tolerance
    assert not exact


@parametrize_jobs(traffic.approx_message_quantiles)
def test_quantile_rank_error_is_within_half_a_percent(result):
    rows = query_duckdb(result.data_dir, expand_sql(SORTED_MEASURES_SQL))
    exact = {(row["topic"], row["measure"]): row["ordered"] for row in rows}
    for row in result.rows:
        values = exact.pop((row["topic"], row["measure"]))
        n = len(values)
        assert (row["n"], row["min_value"], row["max_value"]) == (
            n,
            values[0],
            values[-1],
        )
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, row[name]) >= (quantile - 0.005) * n - 1
    assert not exact

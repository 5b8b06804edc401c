"""Tests that each job with a SQL equivalent returns the same rows as that query in DuckDB."""

from codelattice.catalog import JOBS
from codelattice.sql import equivalent_sql
from tests.support.tables import assert_same_rows, parametrize_jobs, query_duckdb


@parametrize_jobs(*filter(equivalent_sql, JOBS.values()))
def test_job_matches_equivalent_sql(job, result):
    assert_same_rows(result.rows, query_duckdb(result.data_dir, equivalent_sql(job)))

"""Reference SQL queries for validating job results with DuckDB.

A job's query is stored in ``JOB_NAME.sql`` next to its module and reads the input tables as
views of the same names. A ``{{path}}`` directive includes another file from this package.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+\.sql)}}")


def expand_sql(statement: str) -> str:
    """Recursively expand the include directives in a SQL statement."""

    def resolve_include(match: re.Match) -> str:
        return expand_sql((files(__package__) / match[1]).read_text(encoding="utf-8"))

    return _INCLUDE_PATTERN.sub(resolve_include, statement)


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__) / f"{job.__name__}.sql"
    return (
        expand_sql(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )

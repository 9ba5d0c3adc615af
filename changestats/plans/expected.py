"""Reference SQL for the expected query results, not optimized for scale.

The statements in the ``sql`` directory run on DuckDB against views named after the input tables. Each is
a concise specification of a query's output, and the tests compare the Spark results against them.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_COMMON_SQL_NAME = "_common"


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _COMMON_SQL_NAME)


def expected_sql(name: str) -> str:
    """Return a query's reference SQL, including the shared CTEs."""
    return with_common_tables(_read_sql(name))


def with_common_tables(statement: str) -> str:
    """Prepend the shared CTEs for parsed payloads and feed messages to a statement."""
    return f"{_read_sql(_COMMON_SQL_NAME)}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

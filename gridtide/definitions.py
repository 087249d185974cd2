"""Reference SQL definitions of the queries, written in DuckDB's dialect against the input tables.

The definitions live in the ``sql`` folder next to each query's code. They are written for clarity rather than
scale, and the tests compare every query with its definition.
"""

import re
from importlib.resources import files

_SQL_PACKAGES = ("gridtide.plans", "gridtide.streaming", "gridtide.models")


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` reference into a parenthesised subquery."""
    for package in _SQL_PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql_definition(match[1])})",
                sql_file.read_text("utf-8"),
            )
    raise KeyError(f"no SQL definition of {name}")

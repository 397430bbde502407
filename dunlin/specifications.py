"""Reference SQL queries that specify each job's expected output.

Each query is in the `sql` folder next to its job and runs on DuckDB against views named after the input tables.
They are not optimized for scale. Tests compare job output against them. `{{name}}` references another query.
"""

import re
from importlib.resources import files

PACKAGES = ("dunlin.plans", "dunlin.streaming")


def load_sql_specification(name: str) -> str:
    """Load the named SQL query, recursively expanding `{{name}}` references into subqueries."""
    for package in PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql_specification(match[1])})",
                sql,
            )
    raise KeyError(f"there is no SQL statement of {name}")

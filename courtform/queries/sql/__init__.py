"""Reference implementations of the queries in plain DuckDB SQL, using their default arguments.

The statements share no code with the Spark jobs and are not optimized for scale, so they serve as
an independent check. Each file is one SELECT over the input tables and other files, referenced by
name as tables. ``{{name}}`` inlines a file's statement so that it can run over redefined inputs.
"""

import re
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def build_statement(name: str) -> str:
    """Build a complete SQL statement for ``<name>.sql``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        path = files(__package__) / f"{table}.sql"
        if table not in ctes and path.is_file():
            sql = path.read_text(encoding="utf-8")
            for dependency in _TABLE_NAME_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[table] = _INCLUDE_PATTERN.sub(
                lambda match: build_statement(match[1]), sql
            )

    add_cte(name)
    clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"

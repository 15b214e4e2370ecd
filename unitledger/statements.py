"""Reference SQL statements for the queries, in the DuckDB dialect.

They live in the ``sql`` directories next to the plans and share no code with them, so they serve as an
independent check. A statement can select from the input tables and from other statements by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that includes its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in sql_by_name:
                load_with_dependencies(dependency)
        sql_by_name[statement_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

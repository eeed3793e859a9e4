"""Reference SQL definitions of the queries.

Most queries have a ``.sql`` file next to their code with a straightforward, unoptimized DuckDB
implementation. The tests check each query against its definition. A definition can reference
the plant's tables by name, as well as any definitions it lists after ``-- uses:``.
``${name}`` inlines another definition, whose table names then resolve in the enclosing scope.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, keyed by name in dependency order."""
    sql = _files()[name].read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(USES_DIRECTIVE):
            for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                sql_by_name |= _load_with_dependencies(dependency.strip())
    return sql_by_name | {
        name: re.sub(r"\$\{(\w+)}", lambda match: load_sql_definition(match[1]), sql)
    }


def has_sql_definition(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return ``<name>.sql`` as a self-contained statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

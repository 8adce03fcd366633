"""Reference SQL queries that define each report's output under the default settings.

Each query is stored in the `sql` directory next to its report's code and runs on DuckDB, against views named after
the input tables. The queries favour clarity over speed: they document the business rules, and the tests compare
Spark results against them. A first line `-- uses: a, b` declares a query's dependencies.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def load_sql_definition(name: str) -> str:
    """Return the named query with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

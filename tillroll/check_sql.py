"""DuckDB reference queries that define each job's expected output independently of the Spark code.

Each query is stored in ``sql/<name>.sql`` in its job's package and reads the input tables as views. A
``-- uses: a, b`` line declares the other queries it depends on.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")
_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_sources() -> dict[str, str]:
    paths = [
        path
        for sql_dir in _SQL_DIRS
        for path in (files("tillroll") / sql_dir).iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql, dependencies = _load_sql_sources()[name], {}
    for line in _DEPENDENCY_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependencies.update(_resolve_dependencies(dependency))
    return {**dependencies, name: sql}


def list_statement_names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    return sorted(_load_sql_sources())


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""DuckDB reference queries that reproduce plan results from the tables of a `Dataset`.

Each `<plan>.sql` is written for readability rather than performance. Each file in `views` defines
a named relation shared by the queries.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


@cache
def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def _resolve_view_dependencies(query: str, views: dict[str, str]) -> dict[str, str]:
    """Return a query's direct and transitive view dependencies in topological order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name], views) | {
                name: views[name]
            }
    return dependencies


def with_view_definitions(query: str) -> str:
    """Return the query with its view dependencies prepended as CTEs."""
    dependencies = _resolve_view_dependencies(
        query, _read_sql_files(files(__name__) / "views")
    )
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def load_statements() -> dict[str, str]:
    """Load the self-contained SQL statements, keyed by plan name."""
    return {
        plan: with_view_definitions(query)
        for plan, query in _read_sql_files(files(__name__)).items()
    }

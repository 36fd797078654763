"""Independent DuckDB SQL reference implementations of the queries.

The SQL files are in a ``sql`` folder next to the queries, one file per query. They read the export
tables as views and can reference each other by file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def build_statement(name: str) -> str | None:
    """Return a query's SQL with its dependencies as CTEs, or None if it has no SQL equivalent."""
    if name not in _load_sql_files():
        return None
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    graph = {name: [table for table in referenced_tables if table in _load_sql_files()]}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph

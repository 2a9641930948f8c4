"""Reference SQL queries, in the DuckDB dialect, that define the expected output of the jobs.

Each query is stored in a ``sql`` directory next to its job and uses naive joins for readability. A query
can reference another by its file name. The tests compare job output against these queries.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Return the named definition as a single query over the source tables, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        relations = re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[current]
        )
        dependencies[current] = sorted(set(filter(has_definition, relations)))
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

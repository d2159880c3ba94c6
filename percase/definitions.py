"""Reference SQL for each job's output under the default config.

The queries are stored alongside the jobs, in ``plans/sql`` and ``streaming/sql``, and run in DuckDB
against the source tables. They share no code with the jobs, so they validate results independently
and summarize each job's rules. A ``-- uses: a, b`` line declares a query's dependencies.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
]


def list_sql_definitions(*extra_dirs: Path) -> set[str]:
    """Return the names of all SQL definitions, for both jobs and shared steps."""
    return set(_files(*extra_dirs))


def build_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    files = _files(*extra_dirs)
    queries: dict[str, str] = {}
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        step = pending.pop()
        queries[step] = files[step].read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", queries[step], re.MULTILINE)
        deps[step] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in deps[step] if dep not in queries]
    ctes = [
        f"{step} AS (\n{queries[step]})"
        for step in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _files(*extra_dirs: Path) -> dict[str, Path]:
    sql_dirs = [*_SQL_DIRS, *extra_dirs]
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}

"""Reference SQL definitions of the query results.

Each package has a ``sql`` directory with one file per relation, written in DuckDB SQL against the raw tables. The
definitions favour simplicity over scalability and serve as documentation and test oracles for the Spark code.
Comments such as ``-- uses: payment_rows`` declare a file's dependencies on other relations.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_sources() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the relation's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"-- uses: (.+)", _load_sql_sources()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            relation
            for dep in direct_deps
            for relation in [*_resolve_dependencies(dep), dep]
        )
    )


def list_relations() -> list[str]:
    """Return the sorted names of all relations with a SQL definition."""
    return sorted(_load_sql_sources())


def build_relation_sql(name: str) -> str:
    """Build a complete SQL statement for the relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{_load_sql_sources()[relation]})"
        for relation in [*_resolve_dependencies(name), name]
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"

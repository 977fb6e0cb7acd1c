"""Independent DuckDB SQL reference implementations used to test the Spark queries.

Each statement is stored in ``sql/<query name>.sql`` next to the Spark code and reads the source tables
by name. A ``-- uses: a, b`` directive makes other statements available to it as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_duckdb_sql(name: str) -> str:
    """Return the named statement as executable SQL with its dependencies inlined."""
    return inline_dependencies(statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = "".join(
        f"{name} AS (\n{statements()[name]}),\n"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    )
    return f"WITH {ctes}answer AS (\n{statement})\nSELECT * FROM answer"


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's dependencies in topological order. Names may repeat."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(statements()[name]), name)
    ]

"""Reference queries in DuckDB SQL, used to test the Spark jobs against a second engine.

Each package keeps its definitions in a `sql` folder, one SELECT per file, named after the result.
A definition references data folder tables or other definitions by name. Jobs never run them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def statement(name: str) -> str:
    """Build a definition's query over the data folder tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[name])
    deps = [
        dep
        for source in sources
        if source in _load_sql_definitions()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*deps, name]))

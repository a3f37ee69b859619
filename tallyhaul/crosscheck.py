"""Reference SQL in the DuckDB dialect for independently verifying query results.

Each statement is stored next to its query's module as ``<query>.sql``. A ``$name`` placeholder expands to the
contents of ``name.sql`` in the same directory or its parent.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_duckdb_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        sibling_path = path.with_name(f"{match[1]}.sql")
        return _expand_sql_includes(
            sibling_path
            if sibling_path.exists()
            else path.parent.with_name(sibling_path.name)
        )

    return re.sub(
        r"\$([a-z_]+)", resolve_include, path.read_text(encoding="utf-8").strip()
    )

"""Reference SQL for the named queries. A ``${name}`` placeholder inlines that query's SQL as a subquery."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("sql/*/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _SQL_FILES


def expected_sql(name: str) -> str:
    """Return the query's DuckDB SQL with placeholders expanded. It reads views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])}\n)", template
    )

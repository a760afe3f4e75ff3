"""Load the reference SQL for each query, written in the DuckDB dialect.

Statements are stored in each package's ``sql`` directory and written for clarity, not scale. The
tests compare every query with its reference SQL. ``{{name}}`` inlines a statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_PATHS


def load_equivalent_sql(name: str) -> str:
    """Load a query's SQL and expand its placeholders. It reads views named after input tables."""
    template = _SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", template
    )

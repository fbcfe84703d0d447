"""DuckDB SQL that defines each plan's expected output, using views named after the input tables."""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEWS_DIR = _PLANS_DIR / "views"


def load_plan_statements() -> dict[str, str]:
    """Return the SQL statement for each deterministic plan, keyed by plan name."""
    sql_files = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _VIEWS_DIR
    )
    return {
        path.stem: expand_views(path.read_text(encoding="utf-8")) for path in sql_files
    }


def expand_views(statement: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the subquery in `views/<name>.sql`."""

    def load_subquery(match: re.Match[str]) -> str:
        view_sql = (_VIEWS_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_views(view_sql)})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)

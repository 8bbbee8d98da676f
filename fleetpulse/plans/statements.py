"""Reference SQL statements for validating query results with DuckDB.

Each query's SQL is in ``NAME.sql`` next to its module. It references tables by name, and can
include shared definitions from ``views`` by listing them in a ``-- uses:`` line. In that line,
``A as B`` substitutes view A for B, which changes the input of the views that depend on B.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")


def statement_for(query: Callable) -> str | None:
    """Return the query's self-contained SQL statement, or ``None`` if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_views(sql_path.read_text()) if sql_path.exists() else None


def with_views(body: str) -> str:
    """Return the statement with the views it uses prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _collect_views(body, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _collect_views(sql: str, views: dict[str, str]) -> dict[str, str]:
    """Recursively add the views that ``sql`` uses to ``views``, in dependency order."""
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in views:
                view_sql = (_VIEWS_DIR / f"{source}.sql").read_text()
                _collect_views(view_sql, views)
                views[alias or source] = view_sql
    return views

"""Assembly of the DuckDB statements that state what the jobs return.

Each statement reads the source tables under their own names; derived inputs
(the fact tables, dimensions, summaries) are given as named subqueries.
"""

from __future__ import annotations


def with_views(sql: str, **views: str) -> str:
    """Prefix ``sql`` with ``WITH name AS (view), ...`` in the given order."""
    if not views:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql.strip()}\n)"

"""Query plans over the sale register, grouped by the product they serve.

``sql/`` holds plain SQL statements (DuckDB dialect) that state the result of
many queries independently of the Spark plans; the test suite runs them over
the same tables and compares.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str | None:
    """The SQL statement stating the result of query ``name``, if there is one."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``sql/<name>.sql`` file computes the result of the query of that name
directly from the raw tables, registered as views under their table names.
The test suite runs both and compares them row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Expected results written as SQL (DuckDB dialect), to check jobs against an independent engine.

``scored_rows.sql`` holds the cleaning, scoring and zone stages as one WITH
list; every other file is a final SELECT that continues it. The views it
reads are the input tables under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """Full DuckDB SQL of the named query (prefix WITH list + its SELECT)."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    prefix = (SQL_DIR / "scored_rows.sql").read_text()
    return prefix + "\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "scored_rows")

"""End-to-end jobs. Each takes a Spark session and the folder holding the input
tables and returns a DataFrame; jobs that persist tables write them under a fresh
folder of the session's shared checkpoint folder.

``sql/`` holds, for many jobs, a DuckDB statement over the same tables (registered
as views under their names) that states what the job returns; the tests compare
each job with its statement."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The DuckDB statement stating what job `name` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

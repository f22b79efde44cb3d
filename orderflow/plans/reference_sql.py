"""Reference SQL (DuckDB dialect) for the named jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name,
over views named after the tables of a data folder, with the jobs' default
parameters.  The tests run them in DuckDB and compare with Spark's output.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

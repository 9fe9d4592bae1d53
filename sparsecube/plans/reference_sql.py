"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file beside this module computes the same result as
the Spark job of that name, in DuckDB SQL over the landed tables registered as
views under their table names. The tests run both and compare; the Spark job
is what runs at scale.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

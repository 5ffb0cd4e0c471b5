"""Reference SQL for the deterministic reports, one ``.sql`` file per report.

The statements run on DuckDB over the same tables registered as views under
their own names.  They state each result with plain windows and correlated
subqueries, independently of the bucketed Spark plans, and serve as the
tests' second opinion.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL statements of the reports, one ``<query>.sql`` file each.

Each file states, in plain SQL over tables registered under their own names,
what one report returns.  The test suite runs them in DuckDB over small table
folders and compares the result with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the report modules."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

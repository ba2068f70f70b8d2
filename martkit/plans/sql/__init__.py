"""Reference SQL for the queries, one file per query, for DuckDB.

Each file is a single SELECT over views named like the input tables
(``web_events``, ``accounts``, ``employees`` ...).  The test suite runs it
next to the Spark job of the same name and compares the results; it states
what each query returns in plain SQL, independently of how the Spark plan
computes it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

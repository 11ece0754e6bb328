"""Reference SQL of the analyses, for checking the Spark plans against DuckDB.

Each ``aurum/plans/sql/NAME.sql`` states in plain SQL what the query NAME
returns, over views named ``trades`` and ``accounts``.  The test suite runs
them in DuckDB and compares the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files("aurum.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

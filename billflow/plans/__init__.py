"""Query plans: billing queries, control-table and run-log reports, profiling.

Each job with an exactly stated result has a DuckDB SQL file of the same name
beside the module that computes it; ``reference_sql(name)`` returns its text.
The SQL restates the result over the raw tables and serves as an independent
check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]


def _sql_files() -> dict[str, Path]:
    return {p.stem: p for p in _PACKAGE.rglob("*.sql")}


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states the result of job ``name``."""
    return _sql_files()[name].read_text()


def reference_sql_names() -> list[str]:
    return sorted(_sql_files())

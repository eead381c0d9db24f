"""Plain-SQL statements of what some jobs return.

Each ``<job>.sql`` file beside a job's code states that job's result over the
input tables registered as views under their stored names. The statements
serve as independent checks of the Spark plans (they run on DuckDB as well as
on Spark SQL).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def all_reference_sql() -> dict[str, str]:
    """Every job's reference SQL by job name."""
    return {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}

"""Reference SQL for the jobs whose result plain SQL can state.

Each file is named after the job it checks and runs in DuckDB over views
named after the input tables; the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the data folder's
tables as views of the same names.  The test suite runs these against the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))

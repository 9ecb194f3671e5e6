"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the tables it needs with their declared schemas, composes the
operators of :mod:`acqlens.operators` and returns the result DataFrame (jobs
that publish tables also write them).  Beside the job modules, ``*.sql``
files state several results in plain SQL over the same tables; the test
suite compares the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """The plain-SQL statement of a result, stored as ``<name>.sql`` beside the jobs."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of every result stated in plain SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""End-to-end jobs. Each takes a SparkSession and the folder holding the tables.

Where a job's result can be stated in plain SQL, the statement sits beside
the job as ``<job>.sql``; the test suite runs it in DuckDB over the same
tables and compares.
"""

from __future__ import annotations

from importlib import resources


def stated_sql(name: str) -> str:
    """The SQL statement ``<name>.sql`` stored beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

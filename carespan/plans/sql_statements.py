"""Access to the DuckDB statements that state what each job returns.

Each ``sql/<job>.sql`` file is an independent, plain-SQL statement of one
job's result over the source tables registered as views under their own
names.  The test-suite runs them in DuckDB and compares with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(job: str) -> str:
    return resources.files("carespan.plans").joinpath("sql", f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    folder = resources.files("carespan.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

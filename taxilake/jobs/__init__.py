"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the result DataFrame.

Jobs that store results (views, loads, snapshots) write under the session's
storage root (``spark.checkpoint.dir``), each run in a folder of its own.
"""

from importlib import resources


def statement(name: str) -> str:
    """The plain-SQL statement (DuckDB dialect) of job ``name``'s result."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

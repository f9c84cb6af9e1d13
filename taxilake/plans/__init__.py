"""The analytic queries, each a ``DataFrame -> DataFrame`` function over the
trip table (and, for the loader reports, over delivered lines).

Beside the code lie ``<query>.sql`` files: the same results stated in plain
SQL over tables registered under their names (DuckDB dialect), used to check
the Spark plans on small data.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The plain-SQL statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

"""The data work, as functions from DataFrames to DataFrames.

Next to the modules lie ``<query>.sql`` files: independent DuckDB statements
over the same tables (registered as views under their names) that state what
a query returns.  The tests compare each query with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

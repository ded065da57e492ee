"""DataFrame-to-DataFrame operators: the building blocks of every job."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect) stating what the operator named ``name`` returns.

    These statements read the tables as views under their own names and serve
    as independent checks of the Spark plans.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

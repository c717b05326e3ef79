"""SQL statements that state what some queries return, for checking them on another engine.

Each ``<query>.sql`` file reads the tables as views named after them (``dm_venta``,
``dm_cliente``, ...). It says in plain joins and groupings what the query returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

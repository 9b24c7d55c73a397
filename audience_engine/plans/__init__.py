"""Named jobs over a folder of tables.

Every job is a function ``job(spark, tables_dir, **parameters) -> DataFrame``
that reads the declared tables from ``tables_dir`` and runs one operator
chain; the defaults are the parameters of the daily run. Jobs with effects
write under the session's checkpoint folder (see ``sources.workspace``) and
return a read of what they stored.

Many jobs have a DuckDB statement beside them, ``<job>.sql``, that states the
same result over views named after the tables; ``check_sql`` returns it.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The DuckDB statement that states job ``name``'s result with its defaults."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )

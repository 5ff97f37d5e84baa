"""Jobs over a folder of star tables.

Each job takes ``(spark, data_dir, ...)``, reads only the tables and columns
it needs and returns a lazy DataFrame (or, for writing jobs, the written
result read back).  Jobs write to new folders only: a path that exists stops
them, so no earlier result is ever removed.  Where the result can be stated in SQL, a DuckDB query of
the same name in ``shelfwise/plans/sql`` states it over the raw tables;
the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement that defines the result of job ``name`` over the raw tables."""
    return resources.files("shelfwise.plans").joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    folder = resources.files("shelfwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

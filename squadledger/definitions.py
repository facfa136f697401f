"""Load the reference DuckDB SQL that tests compare each job's output against."""

from __future__ import annotations

import sys
from collections.abc import Callable
from importlib.resources import files


def load_sql_definition(job: Callable) -> str | None:
    """Return a job's reference query on the input tables, or ``None`` if it has no fixed result.

    Reads ``<job name>.sql`` from the job's package and adds the shared CTEs from ``terms.sql``.
    """
    package = sys.modules[job.__module__].__package__
    if not package:
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Insert the shared CTEs at the ``{terms}`` placeholder, or prepend them if there is none."""
    ctes = (files(__package__) / "terms.sql").read_text(encoding="utf-8")
    if "{terms}" in query:
        return query.replace("{terms}", ctes)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"

"""Plain SQL statements of what some jobs return, for checking them with another engine.

Each ``sql/<job>.sql`` file states a job's result over the same tables, registered as
views under their table names. They are written for DuckDB, which runs them on one
machine, and serve as an independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def statement(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}

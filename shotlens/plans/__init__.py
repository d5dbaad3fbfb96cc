"""Jobs over the tables of a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what a job returns, kept beside the job as a
    cross-check (``sql/<name>.sql``); it reads the tables as views named
    after them."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))

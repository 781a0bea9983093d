"""Reference SQL, one file per query, stating what a query returns.

The statements run on DuckDB over the same tables registered as views under
their names. They serve as tests of the Spark jobs: a different engine and a
different formulation that must give the same rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))

"""Reference SQL for some jobs, in DuckDB's dialect, kept as ``sql/<job>.sql``.

Each statement reads the raw tables as views named after them and states
the job's result by a different route (DuckDB's own JSON functions), so
tests can compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out

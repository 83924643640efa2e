"""Reference SQL for the reports, one ``<report>.sql`` file per report.

Each file is a self-contained query over the raw tables (one view per table,
named as the table) that states what the report returns, written
independently of the Spark code.  The tests run them in DuckDB.
"""

from __future__ import annotations

import glob
import os

_DIRS = (os.path.join(os.path.dirname(__file__), "operators", "sql"),)


def reference_sql(name: str) -> str:
    for d in _DIRS:
        f = os.path.join(d, f"{name}.sql")
        if os.path.exists(f):
            with open(f, encoding="utf-8") as fh:
                return fh.read()
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    out = {}
    for d in _DIRS:
        for f in sorted(glob.glob(os.path.join(d, "*.sql"))):
            out[os.path.basename(f)[:-4]] = reference_sql(os.path.basename(f)[:-4])
    return out

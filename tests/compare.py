"""Comparing a Spark result with an independent DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


class DuckResult:
    """Rows and column names of a DuckDB query, as native Python values."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(path: str, sql: str) -> DuckResult:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` under ``path`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(path, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas frame as tuples of plain Python values."""
    if isinstance(df, DuckResult):
        return [tuple(_norm(v) for v in r) for r in df.rows]
    if isinstance(df, pd.DataFrame):
        return [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(left, right, key: list[int] | None = None, tol: float = 0.0, ordered: bool = False):
    """Assert two results hold the same rows (sorted unless ``ordered``), numbers within ``tol``."""
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        pick = (lambda r: tuple(r[i] for i in key)) if key else (lambda r: r)
        a = sorted(a, key=lambda r: _key(pick(r)))
        b = sorted(b, key=lambda r: _key(pick(r)))
    bad = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

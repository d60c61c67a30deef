"""Comparing a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck(folder: str):
    """A DuckDB connection with every parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(spark_df, cols: list[str], rows: list[tuple], key: list[str] | None = None,
                      tol: float = 1e-9) -> None:
    """Same columns (by name) and the same multiset of rows, floats within ``tol``."""
    got_cols = spark_df.columns
    assert set(cols) == set(got_cols), (cols, got_cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in rows]
    assert len(got) == len(exp), (len(got), len(exp))
    idx = [cols.index(k) for k in (key or cols)]

    def sort_key(t):
        return tuple((x is None, str(x)) for x in (t[i] for i in idx))

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert all(_close(x, y, tol) for x, y in zip(g, e)), (g, e)

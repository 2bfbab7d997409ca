"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("order_lines", "export_files", "score_requests")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    """Multiset (or ordered) equality of row lists with float tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"width differs at row {i}: {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            assert _close(va, ve, rel, abs_tol), f"row {i} differs: {ra} vs {re_}"


def compare_with_sql(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    """Run ``sql`` in DuckDB and compare its rows (by column name) with the Spark DataFrame."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert sorted(names) == sorted(df.columns), f"columns {df.columns} vs {names}"
    actual = [tuple(r[n] for n in names) for r in df.collect()]
    assert_same_rows(actual, expected, rel, abs_tol, ordered)

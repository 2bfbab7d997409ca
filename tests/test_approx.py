"""Sketch-based summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import duck
from valuecraft.plans import labels, lines
from valuecraft.plans.lines_sql import CLEAN_LINES_CTE, WINDOW_REVENUE_SQL


def _rank_ok(sorted_vals: np.ndarray, q: float, got: float) -> bool:
    n = len(sorted_vals)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return got in set(sorted_vals[lo - 1 : hi].tolist())


def test_approx_distinct_keys_within_ten_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.execute(
            CLEAN_LINES_CTE
            + "SELECT region, count(DISTINCT order_id) FROM clean WHERE region IS NOT NULL GROUP BY region"
        ).fetchall()
    )
    got = {r["region"]: r["n_keys_est"] for r in lines.approx_distinct_keys(spark, sf001).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.1 * n


def test_approx_describe_numeric_ranks(spark, sf001):
    con = duck(sf001)
    rows = {r["column_name"]: r for r in lines.approx_describe_numeric(spark, sf001).collect()}
    for col in ("quantity", "unit_price_net", "amount"):
        vals = np.sort(
            np.array([v[0] for v in con.execute(CLEAN_LINES_CTE + f"SELECT CAST({col} AS DOUBLE) FROM clean WHERE {col} IS NOT NULL").fetchall()])
        )
        r = rows[col]
        assert r["n"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        assert r["mean"] == pytest.approx(vals.mean(), rel=1e-9)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, q, r[name]), (col, name)


def test_approx_ltv_cap(spark, sf001):
    con = duck(sf001)
    vals = np.sort(np.array([float(v[1]) for v in con.execute(WINDOW_REVENUE_SQL).fetchall()]))
    r = labels.approx_ltv_cap(spark, sf001).collect()[0]
    assert r["n_active"] == len(vals)
    assert _rank_ok(vals, 0.25, r["q1"]) and _rank_ok(vals, 0.75, r["q3"])
    assert r["cap"] == pytest.approx(r["q3"] + 1.5 * (r["q3"] - r["q1"]))
    assert r["n_capped"] == int((vals > r["cap"]).sum())

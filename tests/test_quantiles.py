"""Exact quantiles against numpy, and the small summary fixture."""

from __future__ import annotations

import numpy as np
import pytest

from valuecraft.operators import histograms
from valuecraft.operators.describe import describe_columns
from valuecraft.operators.quantiles import exact_quantiles

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


@pytest.mark.parametrize("parts", [256, 4, 2])
def test_exact_quantiles_match_numpy(spark, parts, monkeypatch):
    monkeypatch.setattr(histograms, "PARTS", parts)
    rng = np.random.default_rng(3)
    groups = {
        "skewed": np.round(rng.lognormal(3, 2, 500), 2),
        "ties": rng.integers(0, 5, 300).astype(float),
        "negative": np.round(rng.normal(-50, 30, 101), 3),
        "single": np.array([7.5]),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, "v", PROBS, ["g"])
    for g, vals in groups.items():
        want = np.quantile(vals, PROBS, method="linear")
        assert got[(g,)]["n"] == len(vals)
        assert got[(g,)]["q"] == pytest.approx(list(want), rel=1e-12, abs=1e-9)


def test_describe_fixture(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    r = describe_columns(df, ["x"]).collect()[0]
    assert (r["n"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((1.75, 2.5, 4.75))

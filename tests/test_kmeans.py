"""Deterministic one-dimensional k-means: fixtures, a plain brute-force rewrite."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuecraft.operators import histograms
from valuecraft.operators.kmeans1d import fit_kmeans_1d, literal_rank


def brute_force(values: list[float], k: int, max_iter: int = 300):
    """The definition written out plainly: both starts, midpoint assignment, keep the better."""
    xs = np.array(sorted(values), dtype=float)
    distinct = np.unique(xs)
    kk = min(k, len(distinct))

    def lloyd(c):
        c = list(c)
        for _ in range(max_iter):
            mids = [(a + b) / 2 for a, b in zip(c, c[1:])]
            idx = np.array([sum(1 for m in mids if m < x) for x in xs])
            new = [xs[idx == j].mean() if (idx == j).any() else c[j] for j in range(kk)]
            if new == c:
                break
            c = new
        mids = [(a + b) / 2 for a, b in zip(c, c[1:])]
        idx = np.array([sum(1 for m in mids if m < x) for x in xs])
        sse = sum(((xs[idx == j] - c[j]) ** 2).sum() for j in range(kk))
        return c, sse, [int((idx == j).sum()) for j in range(kk)]

    q = sorted(np.quantile(distinct, [(2 * j + 1) / (2 * kk) for j in range(kk)], method="linear"))
    ff = [distinct[0]]
    while len(ff) < kk:
        d = np.min(np.abs(distinct[:, None] - np.array(ff)[None, :]), axis=1)
        ff.append(distinct[int(np.argmax(d))])
    a = lloyd(q)
    b = lloyd(sorted(ff))
    return b if a[1] - b[1] > 1e-9 * a[1] else a


FIXTURE = [1, 2, 3, 11, 12, 13, 21, 22, 23, 31, 32, 33]


def test_fixture_errors_and_centres(spark):
    df = spark.createDataFrame([(float(v),) for v in FIXTURE], "v double")
    fits = fit_kmeans_1d(df, "v", [1, 2, 4])[()]
    assert [round(fits[k].total_sse, 6) for k in (1, 2, 4)] == [1508.0, 308.0, 8.0]
    assert fits[4].centres == pytest.approx([2, 12, 22, 32])


def test_skewed_fixture_prefers_farthest_first(spark):
    df = spark.createDataFrame([(v,) for v in (-30, 0, 40, 100, 200, 500, 1000)], "v long")
    fit = fit_kmeans_1d(df, "v", 4)[()][4]
    assert fit.centres == pytest.approx([10 / 3, 150, 500, 1000], rel=1e-9)
    assert fit.total_sse == pytest.approx(7466.666667, rel=1e-6)


@pytest.mark.parametrize("seed,parts", [(1, 256), (2, 256), (3, 2)])
def test_matches_brute_force_in_groups(spark, seed, parts, monkeypatch):
    monkeypatch.setattr(histograms, "PARTS", parts)
    rng = np.random.default_rng(seed)
    groups = {
        "a": list(np.round(rng.lognormal(4, 1.5, 150), 2)),
        "b": list(rng.integers(0, 40, 120).astype(float)),
        "c": [5.0, 5.0, 5.0],
        "d": [1.0, 2.0],
    }
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    fits = fit_kmeans_1d(df, "v", [1, 3, 4], ["g"])
    for g, vs in groups.items():
        for k in (1, 3, 4):
            centres, sse, counts = brute_force(vs, k)
            f = fits[(g,)][k]
            assert f.centres == pytest.approx(centres, rel=1e-9, abs=1e-9), (g, k)
            assert f.counts == counts
            assert f.total_sse == pytest.approx(sse, rel=1e-7, abs=1e-7)


def test_rank_is_monotone_and_null_stays_null(spark):
    rng = np.random.default_rng(9)
    vals = [float(v) for v in rng.exponential(100, 300)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    fit = fit_kmeans_1d(df, "v", 4)[()][4]
    asc = df.select("v", literal_rank(F.col("v"), fit).alias("r")).collect()
    desc = df.select("v", literal_rank(F.col("v"), fit, descending=True).alias("r")).collect()
    pairs = sorted((r["v"], r["r"]) for r in asc if r["v"] is not None)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    assert [r["r"] for r in asc if r["v"] is None] == [None]
    pairs = sorted((r["v"], r["r"]) for r in desc if r["v"] is not None)
    assert all(a[1] >= b[1] for a, b in zip(pairs, pairs[1:]))
    assert {r for _, r in pairs} == {0, 1, 2, 3}


def test_values_between_the_clusters_get_a_rank(spark):
    """The best start leaves a cluster empty; a value that lies in its range still has a place."""
    counts = {1: 3, 6: 4, 7: 14, 8: 28, 9: 22, 101: 4, 107: 12, 111: 19, 114: 9, 118: 14, 120: 14, 127: 1}
    values = [float(v) for v, n in counts.items() for _ in range(n)]
    assert 0 in brute_force(values, 4)[2]
    fit = fit_kmeans_1d(spark.createDataFrame([(v,) for v in values], "v double"), "v", 4)[()][4]
    assert all(fit.counts) and fit.ranks == list(range(len(fit.centres))) and len(fit.centres) == 3
    places = spark.createDataFrame([(float(v),) for v in np.linspace(-10, 2 * max(values), 200)], "v double")
    for descending in (False, True):
        ranks = {r[0] for r in places.select(literal_rank(F.col("v"), fit, descending)).collect()}
        assert ranks == set(range(len(fit.centres)))

"""Repeat-purchase model and distribution distance against simulation and plain versions. All accounts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from valuecraft.operators.distributions import compare_distributions
from valuecraft.operators.repeat_purchases import Parameters, expected_if_active, fit, forecast, likelihood
from valuecraft.plans import outlook

TRUE = Parameters(0.8, 20.0, 0.9, 2.5)


@pytest.fixture(scope="module")
def accounts() -> list[tuple]:
    """Accounts that buy and leave as the model says."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(20_000):
        rate, leaves = rng.gamma(TRUE.r, 1 / TRUE.alpha), rng.beta(TRUE.a, TRUE.b)
        t, at, last, n = int(rng.integers(100, 700)), 0.0, 0.0, 0
        while (at := at + rng.exponential(1 / rate)) <= t:
            last, n = at, n + 1
            if rng.random() < leaves:
                break
        rows.append((i, n, int(last), t))
    return rows


def test_fit_recovers_the_parameters(spark, accounts):
    summary = spark.createDataFrame(accounts, "order_id long, frequency long, recency long, t long").repartition(3)
    found = fit(summary)
    assert found == pytest.approx(TRUE, rel=0.15)
    x, tx, t = np.array(accounts)[:, 1:].T
    slopes = likelihood(np.log(found), x, tx, t, np.ones(len(x)))[1:]
    assert np.abs(slopes).max() < 1e-2

    r, alpha, a, b = found
    for row in forecast(summary, found, 182).limit(500).collect():
        n = row.frequency
        odds = a / (b + n - 1) * ((alpha + row.t) / (alpha + row.recency)) ** (r + n) if n else 0
        assert row.p_alive == pytest.approx(1 / (1 + odds)) and row.expected_days >= 0


@pytest.mark.parametrize("a", [0.4, 1.0, 2.3])
def test_expected_days_equal_an_average_over_accounts(a):
    model = Parameters(0.7, 15.0, a, 1.9)
    rng = np.random.default_rng(6)
    for x, t in ((0, 10), (3, 200), (60, 330)):
        leaves = rng.beta(a, model.b + x, 400_000)
        plain = np.mean((1 - ((model.alpha + t) / (model.alpha + t + leaves * 182)) ** (model.r + x)) / np.maximum(leaves, 1e-300))
        assert expected_if_active(model, np.array([x]), np.array([t]), 182)[0] == pytest.approx(plain, rel=0.01)


def test_no_accounts(spark):
    none = spark.createDataFrame([], "order_id long, frequency long, recency long, t long")
    assert forecast(none, fit(none), 182).count() == 0


def test_distance_between_distributions(spark):
    rng = np.random.default_rng(5)
    sides = {"ties": (rng.integers(0, 9, 300), rng.integers(2, 12, 200)), "same": ([1, 2, 2], [1, 2, 2, 1, 2, 2]), "apart": ([1, 2], [2**62, -5, 2**62]), "empty": ([3, 5], [])}
    rows = [(f, first, int(x)) for f, both in sides.items() for first, xs in zip((True, False), both) for x in xs] + [("ties", True, None)]
    values = spark.createDataFrame(rows, "feature string, first boolean, x long").selectExpr("feature", "first", "CAST(x AS DECIMAL(24,4)) AS x")
    got = {r.feature: r for r in compare_distributions(values.repartition(5)).collect()}
    for f, (a, b) in sides.items():
        assert (got[f].n_first, got[f].n_second) == (len(a), len(b)) and got[f].mean_first == pytest.approx(np.mean(a))
        every = np.unique([*a, *b])
        distance = max(abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in every) if len(b) else None
        assert got[f].distance == (pytest.approx(distance) if len(b) else None)


def test_reports_of_a_folder(spark, sf0001):
    drift = outlook.request_drift(spark, sf0001).collect()
    assert sorted(r.feature for r in drift) == sorted(outlook.REQUESTED) and all(0 <= r.distance <= 1 for r in drift)
    rows = outlook.repeat_purchase_forecast(spark, sf0001).toPandas()
    assert len(rows) and rows["order_id"].is_unique and rows["p_alive"].between(0, 1).all() and (rows.loc[rows["frequency"] == 0, "p_alive"] == 1).all()
    assert rows["expected_days"].between(0, 182).all()

"""Who will buy again: the BG/NBD model of repeat purchases.

While active, an account buys at a constant rate, which is gamma distributed over
accounts (``r``, ``alpha``). After each purchase day but the first it leaves for
good with a probability that is beta distributed (``a``, ``b``). See Fader, Hardie
and Lee, "Counting your customers the easy way", 2005.

Accounts with the same frequency, recency and age count as one row with a weight.
Every step of the fit is one aggregation over those rows, for the likelihood and
its slopes at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.sources.sinks import checkpointed

MOST_STEPS = 100

# The fit ends where a step changes no parameter by more than this share.
PRECISION = 1e-7

# Parameters stay within exp(-12) and exp(12); data without any repeat purchase would drive them further.
LIMIT = 12.0

# Distance at which slopes are compared to find how they bend.
NUDGE = 1e-4


class Parameters(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


def _running(q: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For every n up to ``most``: sums of log(q + i) and of 1 / (q + i) over i below n."""
    steps = q + np.arange(most)
    return np.append(0.0, np.log(steps).cumsum()), np.append(0.0, (1 / steps).cumsum())


def likelihood(logs: np.ndarray, x: np.ndarray, tx: np.ndarray, t: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Log likelihood of the rows, and its slope along the logarithm of each parameter."""
    r, alpha, a, b = np.exp(logs)
    most = int(x.max(initial=0))
    (log_r, inv_r), (log_b, inv_b), (log_ab, inv_ab) = (_running(q, most) for q in (r, b, a + b))
    active = -(r + x) * np.log(alpha + t)
    left = np.where(x > 0, np.log(a) - np.log(b + np.maximum(x, 1) - 1) - (r + x) * np.log(alpha + tx), -np.inf)
    either = np.logaddexp(active, left)
    gone = np.exp(left - either)
    stays = 1 - gone
    value = log_r[x] + r * np.log(alpha) + log_b[x] - log_ab[x] + either
    slopes = (
        r * (inv_r[x] + np.log(alpha) - stays * np.log(alpha + t) - gone * np.log(alpha + tx)),
        r - alpha * (r + x) * (stays / (alpha + t) + gone / (alpha + tx)),
        gone - a * inv_ab[x],
        b * (inv_b[x] - inv_ab[x] - gone / (b + np.maximum(x, 1) - 1)),
    )
    return np.array([value @ weight, *(s @ weight for s in slopes)])


def fit(summary: DataFrame) -> Parameters:
    """Parameters under which the rows ``(frequency, recency, t)`` are most likely; a plain guess for an empty table."""
    rows = checkpointed(summary.groupBy("frequency", "recency", "t").agg(F.count("*").cast("double").alias("weight")))
    start = rows.agg((F.sum(F.col("t") * F.col("weight")) / F.sum("weight")).alias("age")).first()
    here = np.log([1.0, max(start.age or 1.0, 1.0), 1.0, 1.0])
    around = np.vstack([np.zeros(4), NUDGE * np.eye(4), -NUDGE * np.eye(4)])

    def measured(logs: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                columns = [batch[c].to_numpy() for c in ("frequency", "recency", "t", "weight")]
                values = np.concatenate([likelihood(logs + d, *columns) for d in around])
                yield pd.DataFrame({"slot": np.arange(values.size), "value": values})

        sums = rows.mapInPandas(run, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
        return sums.sort_values("slot")["value"].to_numpy().reshape(len(around), -1)

    found = measured(here) if start.age is not None else None
    for _ in range(MOST_STEPS if found is not None else 0):
        slope = found[0, 1:]
        bends, axes = np.linalg.eigh(((m := (found[1:5, 1:] - found[5:, 1:]) / (2 * NUDGE)) + m.T) / 2)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(bends), 1e-9 * np.abs(bends).max() + 1e-12))  # always uphill
        step /= max(1.0, np.abs(step).max())
        while True:
            there = np.clip(here + step, -LIMIT, LIMIT)
            if np.abs(there - here).max() < PRECISION:
                return Parameters(*np.exp(here).tolist())
            next_ = measured(there)
            if next_[0, 0] >= found[0, 0]:
                break
            step /= 4
        here, found = there, next_
    return Parameters(*np.exp(here).tolist())


def p_alive(model: Parameters, x: Column, tx: Column, t: Column) -> Column:
    """Probability that an account with these purchases is still active."""
    odds = model.a / (model.b + x - 1) * F.pow((model.alpha + t) / (model.alpha + tx), model.r + x)
    return F.when(x == 0, 1.0).otherwise(1 / (1 + odds))


def expected_if_active(model: Parameters, x: np.ndarray, t: np.ndarray, days: float) -> np.ndarray:
    """Expected purchase days in the next ``days`` of accounts that are active now.

    The hypergeometric function of the paper after Euler's transformation, whose series has small terms only.
    """
    r, alpha, a, b = model
    if abs(a - 1) < 1e-6 or abs(a + b - 1) < 1e-6:  # both cases are limits of their surroundings
        a += 3e-6
    c = a + b + x - 1
    z = days / (alpha + t + days)
    term, total, k = np.ones(len(x)), np.ones(len(x)), 0
    while np.abs(term).max(initial=0.0) > 1e-13:
        term = term * (a + b - 1 - r + k) * (a - 1 + k) / ((c + k) * (k + 1)) * z
        total += term
        k += 1
    return c / (a - 1) * (1 - (1 - z) ** (a - 1) * total)


def forecast(summary: DataFrame, model: Parameters, days: int) -> DataFrame:
    """The summary's counts with ``p_alive`` and ``expected_days``, the purchase days expected in the next ``days``."""

    @F.pandas_udf("double")
    def expected(x: pd.Series, t: pd.Series) -> pd.Series:
        return pd.Series(expected_if_active(model, x.to_numpy(), t.to_numpy(), days))

    alive = p_alive(model, F.col("frequency"), F.col("recency"), F.col("t"))
    counts = summary.select("order_id", "frequency", "recency", "t", alive.alias("p_alive"))
    return counts.withColumn("expected_days", F.col("p_alive") * expected("frequency", "t"))

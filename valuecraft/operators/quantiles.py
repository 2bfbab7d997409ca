"""Exact quantiles, grouped, with linear interpolation.

The quantile at probability q of n sorted values is the value at position
q x (n - 1), interpolated linearly between its two neighbours (the rule of
pandas, numpy and SQL ``quantile_cont``): ``lo + frac x (hi - lo)``.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a group with billions of distinct values. Here
values are reduced to ``(group, x, w)`` with a partial aggregation, and the
ranks are found with :mod:`valuecraft.operators.histograms`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.operators.histograms import answers


def weighted_values(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., x, w)``: non-null values as doubles with their multiplicity."""
    base = df.filter(F.col(value_col).isNotNull())
    return base.groupBy(*group_cols, F.col(value_col).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("w"))


def interpolate(lo: float, hi: float, frac: float) -> float:
    """``lo + frac x (hi - lo)``; exactly ``lo`` when there is nothing to interpolate."""
    if frac == 0.0 or lo == hi:
        return lo
    return lo + frac * (hi - lo)


def neighbours(n: int, probs: Sequence[float]) -> tuple[list[int], list[float]]:
    """The two ranks around each quantile of ``n`` values, flattened, and its share of the way between them."""
    positions = [p * (n - 1) for p in probs]
    return [r for p in positions for r in (math.floor(p), math.ceil(p))], [p - math.floor(p) for p in positions]


def exact_quantiles(
    df: DataFrame | None,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    weighted: DataFrame | None = None,
) -> dict[tuple, dict]:
    """Exact interpolated quantiles per group.

    Returns ``{group: {"n", "lo", "hi", "q": [value per prob], "parts": [(lo, hi, frac) per prob]}}``
    for every group with at least one non-null value; ``parts`` lets callers
    interpolate in their own arithmetic (whole microseconds, say).
    ``weighted`` may be passed when the caller already holds ``(group, x, w)``.
    """
    own = weighted is None
    if own:
        weighted = weighted_values(df, value_col, group_cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = answers(weighted, group_cols, lambda h: {"ranks": h.at_ranks(neighbours(h.weight, probs)[0])})
    finally:
        if own:
            weighted.unpersist()
    result = {}
    for g, (h, answer) in found.items():
        ranks = answer["ranks"]
        parts = list(zip(ranks[::2], ranks[1::2], neighbours(h.weight, probs)[1]))
        result[g] = {"n": h.weight, "lo": h.lo, "hi": h.hi, "q": [interpolate(*p) for p in parts], "parts": parts}
    return result

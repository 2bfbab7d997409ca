"""Exact ranks and running totals from histograms that are refined where they are asked.

Quantiles ask which value has a given rank; one-dimensional clusters ask how
many values lie at or below a point, and their sum. Both are answered without
sorting the data or fetching values: per group, the driver keeps disjoint
buckets in ascending order, each with its smallest and largest value, its
weight and its exact sum. A question is settled once no bucket lies across it.
Until then, one aggregation over the value table splits the buckets in
question, of all groups and questions at once: a bucket with more than ``PARTS``
values into as many equal widths and at the points asked for, a smaller one,
together with its neighbours up to that number, into its single values. So a
point that moves a little, as the borders of clusters do, asks for nothing more.
Many groups get fewer parts each, so that the driver has no more to keep.

A question is a generator: it yields the buckets it needs split and returns
its answer. What reaches the driver depends on the questions, not on the data.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Generator, Iterable, Sequence
from decimal import Context, Decimal
from itertools import accumulate, batched
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most parts that a bucket is split into, and about how many the groups share; each gets the least number in any case.
PARTS = 8192
SHARED_PARTS = 8 * PARTS
LEAST_PARTS = 64
# Most buckets split into ``PARTS`` by one aggregation, which bounds the table broadcast for it and the rows it returns.
SPLITS_PER_PASS = 128
_EXACT = Context(prec=76)

Splits = dict[float, set[float]]  # lowest value of a bucket -> points to split it at
Question = Generator[Splits, None, Any]


class Bucket(NamedTuple):
    lo: float
    hi: float
    distinct: int
    weight: int
    total: Decimal


class Histogram:
    """The values of one group, as far as they have been asked for."""

    def __init__(self, bucket: Bucket, parts: int = PARTS) -> None:
        self.parts = parts
        self.lo, self.hi, self.distinct, self.weight, _ = bucket
        self._index([bucket])

    def _index(self, buckets: list[Bucket]) -> None:
        self.buckets = sorted(buckets)
        self._lows = [b.lo for b in self.buckets]
        self._distinct = list(accumulate((b.distinct for b in self.buckets), initial=0))
        self._weights = list(accumulate((b.weight for b in self.buckets), initial=0))
        self._totals = list(accumulate((b.total for b in self.buckets), _EXACT.add, initial=Decimal(0)))

    def replace(self, ranges: list[tuple[float, float]], parts: list[Bucket]) -> None:
        """Put parts in the place of the buckets within the ranges, which are in ascending order."""
        starts = [lo for lo, _ in ranges]
        inside = lambda b: (i := bisect_right(starts, b.lo)) and b.lo <= ranges[i - 1][1]
        self._index([b for b in self.buckets if not inside(b)] + parts)

    def around(self, lo: float) -> tuple[int, int]:
        """The bucket that starts at ``lo``, as a range of buckets, with its neighbours on both sides as long as they hold ``parts`` values together."""
        first = bisect_right(self._lows, lo) - 1
        end, grown = first + 1, True
        while grown:
            grown = False
            if first and self._distinct[end] - self._distinct[first - 1] <= self.parts:
                first, grown = first - 1, True
            if end < len(self.buckets) and self._distinct[end + 1] - self._distinct[first] <= self.parts:
                end, grown = end + 1, True
        return first, end

    def at_ranks(self, ranks: Sequence[int], distinct: bool = False) -> Question:
        """Value at each 0-based rank, counting every value once if ``distinct``, else by its weight."""
        while True:
            ends = self._distinct if distinct else self._weights
            found, splits = [], {}
            for rank in ranks:
                i = bisect_right(ends, rank) - 1
                bucket = self.buckets[i]
                if rank == ends[i] or bucket.lo == bucket.hi:
                    found.append(bucket.lo)
                elif rank == ends[i + 1] - 1:
                    found.append(bucket.hi)
                else:
                    splits[bucket.lo] = set()
            if not splits:
                return found
            yield splits

    def cuts(self, points: Sequence[float]) -> Question:
        """For each point, how many buckets hold the values at or below it; none lies across a point."""
        while True:
            places = [bisect_right(self._lows, p) for p in points]
            splits: Splits = {}
            for p, i in zip(points, places):
                if i and self.buckets[i - 1].hi > p:
                    splits.setdefault(self.buckets[i - 1].lo, set()).add(p)
            if not splits:
                return places
            yield splits

    def mean(self, start: int, end: int) -> float:
        """Weighted mean of the buckets from ``start`` to before ``end``."""
        return float(_EXACT.subtract(self._totals[end], self._totals[start])) / float(self._weights[end] - self._weights[start])


def _totals(values: DataFrame) -> list:
    if "v" in values.columns:
        # 26 + 11 + 1 digits: the product keeps every decimal of the value.
        exact = F.col("v").cast(f"decimal(26,{values.schema['v'].dataType.scale})")
        total = F.sum(exact * F.col("w").cast("decimal(11,0)"))
    else:
        total = F.lit(Decimal(0))
    return [F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("distinct"), F.sum("w").alias("weight"), total.alias("total")]


def _bucket(row) -> Bucket:
    return Bucket(*(row[c] for c in Bucket._fields))


def _numbered(values: DataFrame, group_cols: Sequence[str], groups: Sequence[tuple]) -> DataFrame:
    """``values`` with the number of their group as ``group_number``."""
    if not group_cols:
        return values.withColumn("group_number", F.lit(0))
    names = [f"group_{i}" for i in range(len(group_cols))]
    schema = T.StructType([T.StructField(n, values.schema[c].dataType) for n, c in zip(names, group_cols)] + [T.StructField("group_number", T.IntegerType())])
    table = values.sparkSession.createDataFrame([(*g, i) for i, g in enumerate(groups)], schema)
    same = [values[c].eqNullSafe(F.col(n)) for n, c in zip(names, group_cols)]
    return values.join(F.broadcast(table), same).drop(*names)


def _range_number(ranges: dict[int, list[tuple[int, float, float]]]) -> Column:
    """Number of the range that a value lies in, -1 if in none. ``ranges`` has ``(number, lowest, highest)`` in ascending order per group."""
    tables = {g: tuple(map(np.array, zip(*some))) for g, some in ranges.items()}

    @F.pandas_udf("int")
    def find(group: pd.Series, x: pd.Series) -> pd.Series:
        group, x = group.to_numpy(), x.to_numpy()
        found = np.full(x.size, -1, np.int32)
        for g in np.unique(group):
            if g in tables:
                numbers, lows, highs = tables[g]
                mine = np.flatnonzero(group == g)
                at = np.searchsorted(lows, x[mine], side="right") - 1
                found[mine] = np.where((at >= 0) & (x[mine] <= highs[at]), numbers[at], -1)
        return pd.Series(found)

    return find("group_number", "x")


def _split(values: DataFrame, wanted: Sequence[tuple[int, float, float, bool, set[float]]], n_parts: int) -> list:
    """Parts of the ranges ``(group number, lo, hi, whether to take single values, points)``, as rows with the number ``at`` of their range."""
    ranges: dict[int, list[tuple[int, float, float]]] = {}
    for at, (g, lo, hi, *_) in enumerate(wanted):
        ranges.setdefault(g, []).append((at, lo, hi))
    rows = [(at, lo, hi, single, sorted(points)) for at, (_, lo, hi, single, points) in enumerate(wanted)]
    table = values.sparkSession.createDataFrame(rows, "at int, from double, to double, single boolean, points array<double>")
    x = F.col("x")
    inside = values.withColumn("at", _range_number(ranges)).where("at >= 0").join(F.broadcast(table), "at")
    width = F.least(F.floor((x - F.col("from")) / ((F.col("to") - F.col("from")) / n_parts)), F.lit(n_parts - 1))
    part = F.when(F.col("single"), x).otherwise(width.cast("double"))
    side = F.when(F.col("single"), 0).otherwise(F.size(F.filter("points", lambda p: p < x)))
    return inside.groupBy("at", part.alias("part"), side.alias("side")).agg(*_totals(values)).collect()


def answers(values: DataFrame, group_cols: Sequence[str], ask: Callable[[Histogram], dict[Any, Question]]) -> dict[tuple, tuple[Histogram, dict]]:
    """Put the questions of ``ask`` to every group: ``{group: (histogram, {key: answer})}``.

    ``values`` holds one row per group and distinct value ``x`` with its weight
    ``w``, and the exact value ``v`` if sums are asked for. It is read once per
    round of splits and should be persisted.
    """
    summary = values.groupBy(*group_cols).agg(*_totals(values)).where("distinct > 0").collect()
    n_parts = min(PARTS, max(LEAST_PARTS, SHARED_PARTS // max(len(summary), 1)))
    groups = {tuple(r[c] for c in group_cols): (Histogram(_bucket(r), n_parts), {}) for r in summary}
    numbers = {g: i for i, g in enumerate(groups)}
    numbered = _numbered(values, group_cols, list(groups))
    open_ = [(g, key, question) for g, (histogram, _) in groups.items() for key, question in ask(histogram).items()]
    while open_:
        waiting, splits = [], {}
        for g, key, question in open_:
            try:
                wanted = next(question)
            except StopIteration as end:
                groups[g][1][key] = end.value
                continue
            waiting.append((g, key, question))
            for lo, points in wanted.items():
                splits.setdefault((g, lo), set()).update(points)
        wanted: dict[tuple, tuple] = {}
        for (g, lo), points in sorted(splits.items(), key=lambda s: (numbers[s[0][0]], s[0][1])):
            histogram = groups[g][0]
            first, end = histogram.around(lo)
            bucket = histogram.buckets[first]
            single = end > first + 1 or bucket.distinct <= n_parts
            hi = histogram.buckets[end - 1].hi
            if wanted and (last := next(reversed(wanted)))[0] == g and wanted[last][0] >= bucket.lo:  # reaches into the range before
                wanted[last] = (max(hi, wanted[last][0]), True, set())
            else:
                wanted[g, bucket.lo] = (hi, single, points)
        parts: dict[tuple, tuple[list, list]] = {}
        for some in batched(wanted.items(), SPLITS_PER_PASS * PARTS // n_parts):
            for (g, lo), (hi, *_) in some:
                parts.setdefault(g, ([], []))[0].append((lo, hi))
            for r in _split(numbered, [(numbers[g], lo, *rest) for (g, lo), rest in some], n_parts):
                parts[some[r["at"]][0][0]][1].append(_bucket(r))
        for g, new in parts.items():
            groups[g][0].replace(*new)
        open_ = waiting
    return groups

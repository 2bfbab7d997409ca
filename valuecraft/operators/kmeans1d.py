"""Deterministic one-dimensional k-means, fitted for many groups at once.

Scores, segments and the training label all depend on the clusters, so the
fit is defined exactly rather than seeded at random:

1. Values are reduced to ``(group, value, weight)`` once and persisted.
   k' = min(k, number of distinct values in the group).
2. Two starts. *Quantile*: the interpolated quantiles of the distinct values
   at (2j + 1) / 2k'. *Farthest-first*: the minimum, then repeatedly the
   value farthest from its nearest chosen seed (the smaller on a tie).
3. Lloyd iterations: a value's cluster is the number of midpoints between
   adjacent centres that lie strictly below it; a centre becomes the
   weighted mean of its values (exact decimal sum, cast to double, then
   divided) and an empty cluster keeps its centre. Stop when no centre
   moves or after ``max_iter`` rounds.
4. Keep the quantile result unless farthest-first's squared error is lower
   by more than 1e-9 relative. Ranks number the non-empty centres in
   ascending order.

Every group, every k and both starts advance together on histograms that are
refined around the midpoints (:mod:`valuecraft.operators.histograms`), so an
iteration reads the values only where a midpoint has moved into a part not yet
split there, and the data's size changes neither the method nor the result.
The fitted model is tiny: k centres per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.operators.histograms import Histogram, Question, answers
from valuecraft.operators.quantiles import interpolate, neighbours

MAX_ITER = 300


def _midpoints(centres: Sequence[float]) -> list[float]:
    return [(a + b) / 2.0 for a, b in zip(centres, centres[1:])]


@dataclass
class Fit:
    """One fitted clustering: its centres in ascending order with their weight and error."""

    group: tuple
    k: int
    centres: list[float]
    counts: list[int] = field(default_factory=list)
    sse: list[float] = field(default_factory=list)

    @property
    def ranks(self) -> list[int | None]:
        """Ascending rank of each centre among the non-empty ones (None when empty)."""
        out, r = [], 0
        for c in self.counts:
            if c > 0:
                out.append(r)
                r += 1
            else:
                out.append(None)
        return out

    @property
    def n_ranked(self) -> int:
        return sum(1 for c in self.counts if c > 0)

    @property
    def total_sse(self) -> float:
        return float(sum(self.sse))

    @property
    def midpoints(self) -> list[float]:
        return _midpoints(self.centres)


def _exact_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"decimal(38,{dtype.scale})"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "decimal(38,0)"
    return "decimal(38,10)"


def value_table(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., v exact decimal, x double, w)`` over the non-null values."""
    exact = _exact_type(df.schema[value_col].dataType)
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast(exact).alias("v"))
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumn("x", F.col("v").cast("double"))
    )


def _quantile_seeds(values: Histogram, k: int) -> Question:
    ranks, shares = neighbours(values.distinct, [(2 * j + 1) / (2 * k) for j in range(k)])
    found = yield from values.at_ranks(ranks, distinct=True)
    return sorted(interpolate(*part) for part in zip(found[::2], found[1::2], shares))


def _farthest_seeds(values: Histogram, k: int) -> Question:
    """Between two seeds, the farthest value is next to their midpoint; beyond the last one, it is the largest."""
    seeds = [values.lo]
    while len(seeds) < k:
        near = yield from values.cuts(_midpoints(seeds))
        candidates = [values.hi, *(values.buckets[i - 1].hi for i in near), *(values.buckets[i].lo for i in near)]
        seeds.append(max(candidates, key=lambda x: (min(abs(x - s) for s in seeds), -x)))
        seeds.sort()
    return seeds


def _centres(values: Histogram, k: int, start: Callable[[Histogram, int], Question], max_iter: int) -> Question:
    """Lloyd iterations from one start; asks only for the totals between midpoints."""
    centres = yield from start(values, k)
    for _ in range(max_iter):
        inner = yield from values.cuts(_midpoints(centres))
        ends = [0, *inner, len(values.buckets)]
        moved = [values.mean(i, j) if j > i else c for c, i, j in zip(centres, ends, ends[1:])]
        if moved == centres:
            break
        centres = moved
    return centres


POINTS = T.ArrayType(T.DoubleType())
RUNS_TYPE = T.ArrayType(T.StructType().add("run", T.IntegerType()).add("centres", POINTS).add("mids", POINTS))
STARTS = {"quantile": _quantile_seeds, "farthest": _farthest_seeds}


def fit_kmeans_1d(
    df: DataFrame, value_col: str, ks: int | Sequence[int], group_cols: Sequence[str] = (), max_iter: int = MAX_ITER
) -> dict[tuple, dict[int, Fit]]:
    """Fit every k in ``ks`` for every group of ``df``; returns ``{group: {k: Fit}}``.

    Groups with no non-null value get no entry.
    """
    ks = [ks] if isinstance(ks, int) else list(ks)
    values = value_table(df, value_col, group_cols).persist(StorageLevel.MEMORY_AND_DISK)

    def runs(h: Histogram) -> dict[tuple, Question]:
        return {(k, name): _centres(h, k, start, max_iter) for k in {min(k, h.distinct) for k in ks} for name, start in STARTS.items()}

    try:
        found = answers(values, group_cols, runs)
        fits = _measured(values, group_cols, {(g, *run): centres for g, (_, per_run) in found.items() for run, centres in per_run.items()})
    finally:
        values.unpersist()
    return {g: {k: _better(fits, g, k, min(k, h.distinct)) for k in ks} for g, (h, _) in found.items()}


def _better(fits: dict[tuple, Fit], g: tuple, k: int, n_centres: int) -> Fit:
    best, other = (fits[g, n_centres, start] for start in STARTS)
    if best.total_sse - other.total_sse > 1e-9 * best.total_sse:
        best = other
    # Clusters that ended up empty go, so any value placed later falls to a centre with a rank.
    centres, counts, sse = zip(*(c for c in zip(best.centres, best.counts, best.sse) if c[1] > 0))
    return Fit(g, k, list(centres), list(counts), list(sse))


def _measured(values: DataFrame, group_cols: Sequence[str], runs: dict[tuple, list[float]]) -> dict[tuple, Fit]:
    """Weight and squared error of every cluster of every run, in one aggregation."""
    if not runs:
        return {}
    per_group: dict[tuple, list] = {}
    for i, ((g, *_), centres) in enumerate(runs.items()):
        per_group.setdefault(g, []).append((i, centres, _midpoints(centres)))
    schema = T.StructType([values.schema[c] for c in group_cols]).add("runs", RUNS_TYPE)
    models = values.sparkSession.createDataFrame([(*g, of_group) for g, of_group in per_group.items()], schema)
    # One row of models per group, sent to every task: a large group is not gathered in one.
    models = F.broadcast(models)
    placed = (values.join(models, list(group_cols)) if group_cols else values.crossJoin(models)).select("x", "w", F.inline("runs"))
    cluster = F.size(F.filter("mids", lambda m: m < F.col("x")))
    error = F.col("w") * F.pow(F.col("x") - F.element_at("centres", cluster + 1), 2)
    rows = placed.groupBy("run", cluster.alias("cluster")).agg(F.sum("w").alias("n"), F.sum(error).alias("sse")).collect()
    fits = [Fit(g, k, centres, [0] * len(centres), [0.0] * len(centres)) for (g, k, _), centres in runs.items()]
    for r in rows:
        fits[r["run"]].counts[r["cluster"]] = r["n"]
        fits[r["run"]].sse[r["cluster"]] = r["sse"]
    return dict(zip(runs, fits))


# ---------------------------------------------------------------------------
# Applying a fitted model


def rank_expr(value: Column, mids: Column, ranks: Column, n_ranked: Column, descending: bool) -> Column:
    """Cluster rank of ``value``: count midpoints strictly below it, map the index to its rank."""
    x = value.cast("double")
    idx = F.size(F.filter(mids, lambda m: m < x))
    asc = F.element_at(ranks, idx + 1)
    rank = (n_ranked - 1 - asc) if descending else asc
    return F.when(value.isNull() | mids.isNull(), F.lit(None)).otherwise(rank).cast("int")


def literal_rank(value: Column, fit: Fit | None, descending: bool = False) -> Column:
    """Rank under one fitted model, with the centres inlined as literals (no join at all)."""
    if fit is None:
        return F.lit(None).cast("int")
    mids = F.array(*[F.lit(float(m)) for m in fit.midpoints]) if fit.midpoints else F.array().cast("array<double>")
    ranks = F.array(*[F.lit(r if r is not None else -1) for r in fit.ranks])
    return rank_expr(value, mids, ranks, F.lit(fit.n_ranked), descending)


def fits_frame(spark, fits: dict[tuple, dict[int, Fit]], group_schema: list[T.StructField]) -> DataFrame:
    """Long table of the fitted centres: one row per (group, k, non-empty cluster)."""
    schema = T.StructType(
        group_schema
        + [
            T.StructField("k", T.IntegerType()),
            T.StructField("cluster_rank", T.IntegerType()),
            T.StructField("centre", T.DoubleType()),
            T.StructField("n_values", T.LongType()),
            T.StructField("sse", T.DoubleType()),
        ]
    )
    rows = []
    for g, per_k in fits.items():
        for k, f in per_k.items():
            for c, n, e, r in zip(f.centres, f.counts, f.sse, f.ranks):
                if r is not None:
                    rows.append((*g, k, r, float(c), int(n), float(e)))
    return spark.createDataFrame(rows, schema)

"""Summaries of numeric and time columns, null counts and distribution tables.

Every summary starts from a compact ``(group, value, weight)`` table built
with one partial aggregation, so repeated values (quantities, prices, day
counts) collapse before any shuffle. Exact sums use decimals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.functions.columns import micros_to_ntz, ntz_micros
from valuecraft.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
EXACT_TYPE = "decimal(38,4)"


def moments_table(long_df: DataFrame, group_cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """``(group..., v, x, w)``: each distinct exact value, its double and its count."""
    return (
        long_df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).alias("v"))
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumn("x", F.col("v").cast("double"))
    )


def describe_long(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    probs: Sequence[float] = QUARTILES,
    exact_type: str = EXACT_TYPE,
) -> dict[tuple, dict]:
    """n, mean, sample std, min, quantiles and max per group of a long ``(group, value)`` table.

    ``value`` should be an exact type (integer or decimal); the mean comes
    from an exact decimal sum, the spread from a second pass around it, so
    equal values have none. Groups without values are absent.
    """
    table = moments_table(long_df, group_cols, value_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = table.groupBy(*group_cols).agg(
            F.sum(F.col("v").cast(exact_type) * F.col("w")).alias("s1"),
            F.sum("w").alias("n"),
        ).collect()
        means = [(*(r[c] for c in group_cols), float(Decimal(r["s1"]) / r["n"])) for r in sums]
        schema = T.StructType([*(table.schema[c] for c in group_cols), T.StructField("mean", T.DoubleType())])
        # One row per described group.
        centred = table.join(F.broadcast(table.sparkSession.createDataFrame(means, schema)), list(group_cols))
        squares = centred.groupBy(*group_cols).agg(F.sum(F.col("w") * F.pow(F.col("x") - F.col("mean"), 2)).alias("s2")).collect()
        spread = {tuple(r[c] for c in group_cols): r["s2"] for r in squares}
        q = exact_quantiles(None, "x", probs, group_cols, weighted=table.select(*group_cols, "x", "w"))
        out = {}
        for r in sums:
            g = tuple(r[c] for c in group_cols)
            meta = q[g]
            n = meta["n"]
            out[g] = {
                "n": n,
                "mean": float(Decimal(r["s1"]) / n) if n else None,
                "std": math.sqrt(spread[g] / (n - 1)) if n > 1 else None,
                "min": meta["lo"],
                "max": meta["hi"],
                "q": meta["q"],
            }
        return out
    finally:
        table.unpersist()


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, std, min, p25, p50, p75, max (doubles), over non-null values."""
    spark = df.sparkSession
    long_df = df.select(*[F.col(c).cast(EXACT_TYPE).alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    stats = describe_long(long_df, ["column_name"])
    rows = []
    for c in columns:
        s = stats.get((c,))
        if s is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
        else:
            rows.append((c, s["n"], s["mean"], s["std"], s["min"], *s["q"], s["max"]))
    schema = (
        "column_name string, n bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def describe_timestamps(df: DataFrame, col: str = "ts") -> DataFrame:
    """n, mean, min, quartiles and max of a ``timestamp_ntz`` column, on whole microseconds.

    Mean and interpolated quartiles are truncated toward the past, computed
    exactly from the integer microseconds.
    """
    spark = df.sparkSession
    micros = df.select(ntz_micros(col).alias("value")).filter(F.col("value").isNotNull())
    table = moments_table(micros, []).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = table.agg(F.sum(F.col("v").cast("decimal(38,0)") * F.col("w")).alias("s")).collect()[0]["s"]
        q = exact_quantiles(None, "x", QUARTILES, [], weighted=table.select("x", "w")).get(())
    finally:
        table.unpersist()
    schema = "n bigint, mean bigint, min bigint, p25 bigint, p50 bigint, p75 bigint, max bigint"
    if q is None:
        row = (0, None, None, None, None, None, None)
    else:
        n = q["n"]
        mean = math.floor(Fraction(int(total), n))
        quarts = [int(lo) + math.floor((Fraction(int(hi)) - Fraction(int(lo))) * Fraction(frac)) for lo, hi, frac in q["parts"]]
        row = (n, mean, int(q["lo"]), *quarts, int(q["hi"]))
    raw = spark.createDataFrame([row], schema)
    return raw.select(
        "n", *[micros_to_ntz(c).alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max")]
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column, in one pass; blank strings are not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def box_stats(
    spark: SparkSession, long_df: DataFrame, group_col: str = "stage", value_col: str = "value", whisker: float = 1.5
) -> DataFrame:
    """Quartiles, Tukey whiskers (most extreme values within the fences) and outlier count per group."""
    table = moments_table(long_df, [group_col], value_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q = exact_quantiles(None, "x", QUARTILES, [group_col], weighted=table.select(group_col, "x", "w"))
        fences = []
        for (g,), meta in q.items():
            q1, _, q3 = meta["q"]
            iqr = q3 - q1
            fences.append((g, q1 - whisker * iqr, q3 + whisker * iqr))
        fence_df = spark.createDataFrame(fences, f"{group_col} string, low_fence double, high_fence double")
        inside = (F.col("x") >= F.col("low_fence")) & (F.col("x") <= F.col("high_fence"))
        agg = (
            table.join(F.broadcast(fence_df), group_col)
            .groupBy(group_col)
            .agg(
                F.min(F.when(inside, F.col("x"))).alias("low_whisker"),
                F.max(F.when(inside, F.col("x"))).alias("high_whisker"),
                F.sum(F.when(~inside, F.col("w")).otherwise(F.lit(0))).alias("n_outliers"),
            )
            .collect()
        )
    finally:
        table.unpersist()
    rows = []
    for r in agg:
        q1, med, q3 = q[(r[group_col],)]["q"]
        rows.append((r[group_col], q1, med, q3, r["low_whisker"], r["high_whisker"], int(r["n_outliers"])))
    schema = f"{group_col} string, q1 double, median double, q3 double, low_whisker double, high_whisker double, n_outliers bigint"
    return spark.createDataFrame(rows, schema)


def histogram(long_df: DataFrame, group_col: str = "stage", value_col: str = "value", bins: int = 20) -> DataFrame:
    """Equal-width bins from each group's minimum to maximum; every bin is listed, empty or not.

    Bin b (1..bins) covers [lo + (b - 1)w, lo + bw); the maximum falls in the
    last bin and a constant group puts everything in bin 1. Bounds come from
    one aggregate and are joined back as a per-group row (a handful of rows).
    """
    spark = long_df.sparkSession
    vals = long_df.select(group_col, F.col(value_col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.groupBy(group_col).agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    bdf = spark.createDataFrame([(r[group_col], r["lo"], r["hi"]) for r in bounds], f"{group_col} string, lo double, hi double")
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = vals.join(F.broadcast(bdf), group_col).groupBy(group_col, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bdf.crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (
        grid.join(counts, [group_col, "bin"], "left")
        .select(
            group_col,
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
            (F.col("lo") + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_accounts"),
        )
    )

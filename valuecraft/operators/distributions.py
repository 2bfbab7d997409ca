"""Distance between the distributions of two sets of values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.sources.sinks import checkpointed


def compare_distributions(values: DataFrame, key: str = "feature") -> DataFrame:
    """Per ``key``, compare the values ``x`` of the rows with ``first`` true and of those with false.

    Returns ``n_first``, ``n_second``, their means and ``distance``, the largest
    difference between the shares of both sides at or below any number (the
    Kolmogorov-Smirnov statistic); null where a side is empty.

    Equal values are counted together, then sorted by range over all tasks. Each
    task adds up its own part, on top of the totals of the parts before it.
    """
    counted = values.where("x IS NOT NULL").groupBy(key, "x").agg(F.count_if("first").alias("a"), F.count_if(~F.col("first")).alias("b"))
    parts = checkpointed(counted.repartitionByRange(key, "x").withColumn("part", F.spark_partition_id()))
    totals = parts.groupBy(key, "part").agg(F.sum("a").alias("part_a"), F.sum("b").alias("part_b"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    every = Window.partitionBy(key)
    starts = totals.select(
        key, "part", *(F.coalesce(F.sum(f"part_{s}").over(before), F.lit(0)).alias(f"before_{s}") for s in "ab"), *(F.sum(f"part_{s}").over(every).alias(f"n_{s}") for s in "ab")
    )
    upto = Window.partitionBy(key, "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: (F.col(f"before_{s}") + F.sum(s).over(upto)) / F.nullif(f"n_{s}", F.lit(0))
    placed = parts.join(F.broadcast(starts), [key, "part"]).withColumn("apart", F.abs(share("a") - share("b")))
    mean = lambda s: (F.sum(F.col("x") * F.col(s)).cast("double") / F.nullif(F.sum(s), F.lit(0)).cast("double"))
    return placed.groupBy(key).agg(F.sum("a").alias("n_first"), F.sum("b").alias("n_second"), mean("a").alias("mean_first"), mean("b").alias("mean_second"), F.max("apart").alias("distance"))

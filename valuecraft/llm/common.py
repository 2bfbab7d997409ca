"""Steps that several corpus operators share: staging, components of links, lookups with hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.config import scratch_dir
from valuecraft.sources.sinks import checkpointed

# A key is hot when it holds more than this share of the rows, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and go on from the written table."""
    spark = df.sparkSession
    path = scratch_dir(spark, name, create=False)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row per ``key``, whatever share of the rows one key has.

    ``groups`` has the number of rows of each key in column ``size``. Keys above
    ``HOT_SHARE`` of all rows are few by definition and go out as a broadcast, so
    their rows stay where they are; only the others are shuffled by key.
    Both inputs are read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > F.lit(total * HOT_SHARE)
    hot = F.broadcast(groups.where(is_hot))
    others = rows.join(F.broadcast(groups.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(groups.where(~is_hot), key, how))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: rows ``(id, component)``.

    ``component`` is the smallest id reachable; ids on no link are not listed.
    Alternates two steps until nothing changes: every id links its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest chain, and each round is
    written to the shared checkpoint folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo").distinct()
    pairs, seen = checkpointed(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("id", "other")
        least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("id"), "root").distinct()
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id").where("root > least").select(F.col("root").alias("hi"), F.col("least").alias("lo"))
        pairs = checkpointed(small.unionByName(least.select(F.col("id").alias("hi"), F.col("least").alias("lo"))).distinct())
    roots = pairs.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)

"""Contiguous shards of equal size, from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.sources.sinks import checkpointed


def with_global_offsets(df: DataFrame, order_by: Sequence[str], size: str) -> tuple[DataFrame, int, int]:
    """Number all rows in one global order and sum the sizes before each of them.

    Adds ``row_index`` and ``offset`` (the sum of ``size`` over all earlier
    rows); also returns the number of rows and the sum of all sizes. Rows are
    range partitioned and sorted; only one pair of totals per partition passes
    through the driver. ``order_by`` should identify a row, or the order among
    equal rows is arbitrary. ``df`` is read twice and should be a stored table.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_part", F.spark_partition_id())
    ordered = checkpointed(ordered)
    totals = ordered.groupBy("_part").agg(F.count("*").alias("n"), F.sum(size).alias("s")).orderBy("_part").collect()
    starts, rows, total = {}, 0, 0
    for t in totals:
        starts[t["_part"]] = (rows, total)
        rows, total = rows + t["n"], total + t["s"]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for pdf in batches:
            if pdf.empty:
                continue
            row, before = at or starts[int(pdf["_part"].iloc[0])]
            sizes = pdf[size].to_numpy(np.int64)
            ends = before + np.cumsum(sizes)
            at = (row + len(pdf), int(ends[-1]))
            yield pdf.drop(columns="_part").assign(row_index=np.arange(row, at[0]), offset=ends - sizes)

    schema = T.StructType([f for f in ordered.schema if f.name != "_part"] + [T.StructField("row_index", T.LongType()), T.StructField("offset", T.LongType())])
    return ordered.mapInPandas(number, schema), rows, total


def shard_by_size(df: DataFrame, shards: int, order_by: Sequence[str], size: str) -> DataFrame:
    """Cut the rows, in the order given, into ``shards`` contiguous runs of nearly equal total size.

    Adds ``shard`` (int) and ``slot`` (long, gapless from 0 in every shard).
    A row goes where its middle falls among the equal targets, so a shard
    misses its target by no more than its two border rows. Sizes must be
    positive; an empty table gives an empty result. Rows that are larger than
    a whole target leave shards empty.
    """
    placed, _, total = with_global_offsets(df, order_by, size)
    middle = F.col("offset") * 2 + F.col(size)
    target = F.lit(2 * max(total, 1)).cast("decimal(20,0)")
    placed = placed.withColumn("shard", F.floor(middle.cast("decimal(28,0)") * F.lit(shards) / target).cast("int"))
    first = placed.groupBy("shard").agg(F.min("row_index").alias("_first"))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("row_index") - F.col("_first")).drop("_first", "row_index", "offset")

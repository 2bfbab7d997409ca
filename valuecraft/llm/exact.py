"""Exact de-duplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.llm.common import staged, with_group_values


def normalised(text: Column) -> Column:
    """The text with every run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Name of the digest index stored under ``path``; an index that is not there yet starts empty.

    The index holds one row per distinct text (``digest``, ``keep_id``),
    bucketed and sorted by digest, so a join with it leaves it where it lies.
    Reopen an index with the number of buckets it was made with.
    """
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Add the texts of ``docs`` to the index and tell for every row which one stays.

    Returns ``doc_id``, ``digest`` (SHA-256 of the normalised text),
    ``keep_id`` (the row that stays for this text: the one already in the
    index, or else the smallest ``doc_id`` of this load), ``group_size`` (rows
    of this load with this text) and ``kept``. Rows without an id are left out.
    A text joins the index once; a load that is repeated adds nothing.
    """
    spark = docs.sparkSession
    digests = docs.where("doc_id IS NOT NULL").select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))
    digests = staged(digests, "digests")
    loaded = staged(digests.groupBy("digest").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("group_size")), "digest-groups")
    unseen = loaded.join(spark.table(index).hint("merge"), "digest", "left_anti").select("digest", F.col("least_id").alias("keep_id"))
    unseen.repartition(buckets, "digest").write.insertInto(index)
    known = loaded.select("digest", "group_size").join(spark.table(index).hint("merge"), "digest")
    found = with_group_values(digests, staged(known, "digest-keepers"), "digest", "group_size")
    return found.select("doc_id", "digest", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))

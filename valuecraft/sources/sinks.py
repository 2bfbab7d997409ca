"""Writing result tables.

Every run writes a complete table to a location of its own under the
output root and returns that location: a rerun after a stop produces a new
whole table instead of appending to, or deleting, an earlier one.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from valuecraft.config import scratch_dir, scratch_root
from valuecraft.sources.storage import list_names, make_dirs, read_text, write_text_once


def write_table(df: DataFrame, name: str, root: str | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to a fresh location named after ``name``; returns the path."""
    path = scratch_dir(df.sparkSession, name, root=root, create=False)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage behind it."""
    path = write_table(df, name, root)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the session's checkpoint folder (set up if missing).

    The data is written once to shared storage and the plan behind it is
    dropped, so later jobs and lost executors read the saved rows.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def source_name(kind: str, base_dir: str, *parts: str) -> str:
    """Name to publish a result of this ``kind`` under; the same in every process for the same data folder and parts."""
    location = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    return f"{kind}-" + hashlib.sha256("\n".join([location, *parts]).encode()).hexdigest()[:16]


def _records(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{(root or scratch_root(spark)).rstrip('/')}/current/{name}"


def publish(spark: SparkSession, name: str, path: str, root: str | None = None) -> None:
    """Make ``path`` the current location of ``name``, for this and later processes with the same root.

    Each call adds a record after the result is complete, so readers never see a
    run that stopped halfway. Records are named by time and a random part, so
    runs that publish together do not collide; the later one counts.
    """
    folder = _records(spark, name, root)
    make_dirs(spark, folder)
    write_text_once(spark, f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex}", path)


def published(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The location that :func:`publish` recorded last for ``name``, None if there is none."""
    folder = _records(spark, name, root)
    names = list_names(spark, folder)
    return read_text(spark, f"{folder}/{names[-1]}") if names else None

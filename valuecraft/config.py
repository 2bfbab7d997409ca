"""Defaults shared by the jobs, and the shared scratch folder.

Every default below is a parameter of the job that uses it; callers pass
their own values for other regions, windows or cluster counts.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Region the segment jobs score when none is given.
DEFAULT_REGION = "Varnholm"

# Six-month label window and the three-month feature window before it, half open.
LABEL_WINDOW = (dt.datetime(2018, 6, 1), dt.datetime(2018, 12, 1))
FEATURE_WINDOW = (dt.datetime(2018, 3, 1), dt.datetime(2018, 6, 1))

# Cluster counts: four per RFM metric, three lifetime-value classes.
RFM_K = 4
LTV_K = 3

# Segment names by code, and the score thresholds between them.
SEGMENT_NAMES = ("Low-Value", "Mid-Value", "High-Value")
SEGMENT_MID_ABOVE = 2
SEGMENT_HIGH_ABOVE = 4

# Train/test rule: md5 of "<seed>:<key>", first 8 hex digits mod 10000 below 10000 * test share.
SPLIT_SEED = 56
TEST_SHARE = 0.05

# Tukey fence used for capping and box plots.
WHISKER = 1.5

# Cut-off for the score-versus-value scatter.
SCATTER_LIMIT = 3446

# End of the repeat-purchase observation period.
LIFETIME_PERIOD_END = dt.datetime(2018, 12, 1)


def table_path(base_dir: str, name: str) -> str:
    """Location of one table of a data folder laid out as ``<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by the jobs.

    The cluster names it in ``spark.checkpoint.dir``; when a session has no
    such setting (a test, a laptop), a fresh local folder is created and set
    as the session's checkpoint folder so that later calls agree.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    local = tempfile.mkdtemp(prefix="valuecraft-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, purpose: str, root: str | None = None, create: bool = True) -> str:
    """A new, unique location under ``root`` (default: the shared scratch root) for one run.

    Runs never reuse a location, so no job ever has to delete an earlier
    run's files; ``create=False`` leaves the folder for a writer to make.
    """
    root = root or scratch_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if create:
        from valuecraft.sources.storage import make_dirs

        make_dirs(spark, path)
    return path

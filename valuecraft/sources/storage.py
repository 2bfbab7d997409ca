"""Small file operations on the cluster's file systems (local, HDFS, object stores).

They go through Hadoop's ``FileSystem`` API in the Spark driver, the same
layer Spark itself writes with, so a path means the same thing here as in
``spark.read`` and ``df.write`` whatever its scheme.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def state_of(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of all files under ``path``; another one once the data is written anew or added to."""
    fs, p, _ = _fs_and_path(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists (no overwrite)."""
    fs, p, _ = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()

"""Typed readers for the raw tables.

Every reader declares its schema instead of inferring it, so a file with a
missing or retyped column fails at the scan rather than deep inside a job,
and Parquet column pruning and filter pushdown apply from the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valuecraft.config import table_path

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("created", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_net", T.DecimalType(16, 4)),
        T.StructField("export_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("file_bytes", T.LongType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("recency", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("revenue", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one table with a declared schema; CSV files are read with a header row."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def read_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order-item lines exactly as exported (repeats, bad times and all)."""
    return read_table(spark, table_path(base_dir, "order_lines"), ORDER_LINES_SCHEMA)


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of export files, one row per export."""
    return read_table(spark, table_path(base_dir, "export_files"), EXPORT_FILES_SCHEMA)


def read_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring form posts with their four typed text fields."""
    return read_table(spark, table_path(base_dir, "score_requests"), SCORE_REQUESTS_SCHEMA)

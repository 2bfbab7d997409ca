"""Jobs over the line table: ingest, slices, profiles and ingest checks.

Each job reads the raw exports with a declared schema and applies the same
cleaning rule (see :mod:`valuecraft.operators.cleaning`); filters that only
touch raw columns (region) reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_REGION, LABEL_WINDOW, LIFETIME_PERIOD_END
from valuecraft.functions.columns import ntz_literal, ntz_micros, strip_space, utc_micros
from valuecraft.operators import describe as D
from valuecraft.operators.cleaning import (
    CLEAN_COLUMNS,
    QUARANTINE_COLUMNS,
    clean_lines,
    quarantine_lines,
    region_is,
    sorted_lines,
    ts_in_window,
)
from valuecraft.operators.rfm import lifetime_summary, revenue_sum, window_revenue
from valuecraft.sources.sinks import checkpointed, publish, published, source_name, write_table
from valuecraft.sources.tables import read_order_lines

NUMERIC_COLUMNS = ("quantity", "unit_price_net", "amount")
# Stands for a missing order time in the exports.
PLACEHOLDER_TIME = "1900-01-01 00:00:00"
LATE_AFTER_MICROS = 72 * 3_600_000_000


def all_clean_lines(spark: SparkSession, base_dir: str, columns=CLEAN_COLUMNS, keep_copies: bool = False) -> DataFrame:
    """Clean lines of every region."""
    return clean_lines(read_order_lines(spark, base_dir), None, tuple(columns), keep_copies)


def ingest_order_lines(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Clean the raw exports into the line table and quarantine unreadable rows.

    One scan and one shuffle sort every row into clean lines and quarantined
    rows; each run writes both as one new table partitioned by ``status``
    under ``output_root`` (the clean table is ``status=clean``, the
    quarantine ``status=quarantine``, one row per ``line_id`` with its raw
    text). The finished table is published last and takes the place of the
    one before for whoever looks it up with :func:`ingested_path`. The clean
    table is returned.
    """
    raw = read_order_lines(spark, base_dir)
    sorted_rows = sorted_lines(raw).select(*CLEAN_COLUMNS, "created", "reason", "status")
    path = write_table(sorted_rows, "order_lines_ingest", output_root, partition_by=("status",))
    publish(spark, source_name("order-lines", base_dir), path, output_root)
    return ingested_clean(spark, path)


def ingested_path(spark: SparkSession, base_dir: str, output_root: str | None = None) -> str | None:
    """Location of the line table that the last complete ingest of this data folder wrote, None before the first."""
    return published(spark, source_name("order-lines", base_dir), output_root)


def ingested_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean line table of an ingest run (partition ``status=clean``)."""
    return spark.read.parquet(path).filter(F.col("status") == "clean").select(*CLEAN_COLUMNS)


def ingested_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of an ingest run (partition ``status=quarantine``)."""
    return spark.read.parquet(path).filter(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose order time is unreadable text, one per ``line_id``."""
    return quarantine_lines(read_order_lines(spark, base_dir))


def region_slice(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Clean lines whose region equals ``region`` exactly."""
    return clean_lines(read_order_lines(spark, base_dir), region_is(region))


def window_slice(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, start=LABEL_WINDOW[0], end=LABEL_WINDOW[1]
) -> DataFrame:
    """Clean lines of one region with ``start <= ts < end``."""
    return clean_lines(read_order_lines(spark, base_dir), region_is(region) & ts_in_window(start, end))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw column, every row counted (repeats included)."""
    return D.null_counts(read_order_lines(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of quantity, unit price and amount over the clean lines."""
    return D.describe_columns(all_clean_lines(spark, base_dir, ("line_id", *NUMERIC_COLUMNS)), NUMERIC_COLUMNS)


def describe_created(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Count, mean, earliest, quartiles and latest order time of one region's clean lines."""
    lines = clean_lines(read_order_lines(spark, base_dir), region_is(region), ("line_id", "ts"))
    return D.describe_timestamps(lines, "ts")


def count_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null accounts over all clean lines."""
    lines = all_clean_lines(spark, base_dir, ("order_id",), keep_copies=True)
    return lines.agg(F.count_distinct("order_id").alias("n_keys"))


def key_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account with at least one clean line."""
    return all_clean_lines(spark, base_dir, ("order_id",), keep_copies=True).filter(F.col("order_id").isNotNull()).distinct()


def latest_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest order month and latest order time over all clean lines."""
    lines = all_clean_lines(spark, base_dir, ("ts", "year_month"), keep_copies=True)
    return lines.agg(F.max("year_month").alias("latest_year_month"), F.max("ts").alias("latest_ts"))


def lines_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean lines per stored region value, largest first."""
    lines = all_clean_lines(spark, base_dir, ("region",)).filter(F.col("region").isNotNull())
    return lines.groupBy("region").agg(F.count(F.lit(1)).alias("n_lines")).orderBy(F.desc("n_lines"), "region")


def top_regions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` regions with the most distinct accounts (ties by region text)."""
    lines = all_clean_lines(spark, base_dir, ("region", "order_id"), keep_copies=True).filter(
        F.col("region").isNotNull() & F.col("order_id").isNotNull()
    )
    per_region = lines.groupBy("region").agg(F.count_distinct("order_id").alias("n_keys"))
    # One row per region value: a few dozen rows, ranked in a single small window.
    ranked = per_region.withColumn("position", F.row_number().over(Window.orderBy(F.desc("n_keys"), "region")))
    return ranked.filter(F.col("position") <= n).select(F.col("position").cast("int"), "region", "n_keys")


def latest_lines(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, n: int = 5) -> DataFrame:
    """The ``n`` most recent clean lines of one region (ties: larger ``line_id`` first)."""
    lines = clean_lines(
        read_order_lines(spark, base_dir), region_is(region), ("line_id", "order_id", "ts", "amount")
    ).filter(F.col("ts").isNotNull())
    top = lines.orderBy(F.desc("ts"), F.desc("line_id")).limit(n)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("ts"), F.desc("line_id"))).cast("int")
    ).select("position", "line_id", "order_id", "ts", "amount")


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id`` values delivered more than once, with copy and export counts."""
    raw = read_order_lines(spark, base_dir).select("line_id", "export_id")
    per_line = raw.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("export_id").alias("exports")
    )
    return per_line.filter(F.col("copies") > 1)


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean lines loaded more than 72 hours after they were ordered (order time read as UTC)."""
    lines = all_clean_lines(spark, base_dir, ("line_id", "order_id", "region", "ts", "loaded_at")).filter(
        F.col("ts").isNotNull()
    )
    delay = utc_micros("loaded_at") - ntz_micros("ts")
    day = F.lit(86_400_000_000)
    return lines.filter(delay > LATE_AFTER_MICROS).select(
        "line_id",
        "order_id",
        "region",
        "ts",
        "loaded_at",
        ((delay - F.pmod(delay, day)) / day).cast("bigint").alias("delay_days"),
    )


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct accounts and revenue per (region, order month)."""
    lines = all_clean_lines(spark, base_dir, ("region", "year_month", "order_id", "amount")).filter(
        F.col("region").isNotNull() & F.col("year_month").isNotNull()
    )
    return lines.groupBy("region", "year_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("order_id").alias("n_keys"),
        revenue_sum().alias("revenue"),
    )


def known_times(spark: SparkSession, base_dir: str, columns, keep_copies: bool = False) -> DataFrame:
    """Clean lines of all regions with an account and a real order time."""
    lines = all_clean_lines(spark, base_dir, columns, keep_copies)
    return lines.filter(F.col("order_id").isNotNull() & (F.col("ts") != ntz_literal(PLACEHOLDER_TIME)))


def account_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last order time of every account; null for accounts without a real order time."""
    lines = all_clean_lines(spark, base_dir, ("order_id", "ts"), keep_copies=True).filter(F.col("order_id").isNotNull())
    ts = F.when(F.col("ts") != ntz_literal(PLACEHOLDER_TIME), F.col("ts"))
    return lines.groupBy("order_id").agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts by the month of their first order: how many order again in each later month, and for how much.

    Lines shrink to one row per account and month before the cohorts are
    formed, so the window holds a few rows per account.
    """
    month = (F.year("ts") * 12 + F.month("ts") - 1).alias("month")
    active = known_times(spark, base_dir, ("order_id", "ts", "amount")).groupBy("order_id", month).agg(F.sum("amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("order_id"))
    cohorts = (
        active.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later"))
        .agg(F.count(F.lit(1)).alias("n_active"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"))
    )
    # One row per pair of months from here on.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        (F.floor(F.col("cohort") / 12) * 100 + F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_later",
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct accounts per region with HyperLogLog++ (fixed memory per region)."""
    lines = all_clean_lines(spark, base_dir, ("region", "order_id"), keep_copies=True).filter(F.col("region").isNotNull())
    return lines.groupBy("region").agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("n_keys_est"))


def approx_describe_numeric(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """n, mean, min, max exactly and quartiles from a bounded-memory sketch, per numeric column."""
    lines = all_clean_lines(spark, base_dir, ("line_id", *NUMERIC_COLUMNS))
    long_df = lines.select(*[F.col(c).cast("decimal(38,4)").alias(c) for c in NUMERIC_COLUMNS]).unpivot(
        [], list(NUMERIC_COLUMNS), "column_name", "value"
    )
    stats = long_df.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").cast("double").alias("mean"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
        F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    names = spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def window_revenue_table(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, start=LABEL_WINDOW[0], end=LABEL_WINDOW[1]
) -> DataFrame:
    """Revenue per account inside the label window, before capping (active accounts only)."""
    lines = clean_lines(
        read_order_lines(spark, base_dir), region_is(region) & ts_in_window(start, end), ("order_id", "amount")
    )
    return window_revenue(lines)


def lifetime_summary_table(spark: SparkSession, base_dir: str, period_end=LIFETIME_PERIOD_END) -> DataFrame:
    """Repeat-purchase summary per account over all regions, up to ``period_end``."""
    return lifetime_summary(all_clean_lines(spark, base_dir, ("order_id", "ts", "amount")), period_end)


def profile_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long report: raw null counts, clean numeric summaries, distinct accounts, latest month."""
    raw = read_order_lines(spark, base_dir)
    nulls = D.null_counts(raw).select(
        F.lit("raw").alias("stage"), "column_name", F.lit("nulls").alias("statistic"), F.col("null_count").cast("double").alias("value")
    )
    lines = clean_lines(raw, None, ("line_id", *NUMERIC_COLUMNS, "order_id", "year_month"))
    lines = checkpointed(lines)
    desc = D.describe_columns(lines, NUMERIC_COLUMNS)
    stats = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")
    desc_long = desc.select(
        "column_name", *[F.col(c).cast("double").alias("count" if c == "n" else c) for c in stats]
    ).unpivot(["column_name"], ["count", *stats[1:]], "statistic", "value")
    keys = lines.agg(F.count_distinct("order_id").cast("double").alias("value")).select(
        F.lit("order_id").alias("column_name"), F.lit("distinct").alias("statistic"), "value"
    )
    month = lines.agg(F.max("year_month").cast("double").alias("value")).select(
        F.lit("year_month").alias("column_name"), F.lit("max").alias("statistic"), "value"
    )
    clean = desc_long.unionByName(keys).unionByName(month).select(F.lit("clean").alias("stage"), "*")
    return nulls.unionByName(clean)


def region_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored region value with the branch group it spells, so analysts can see what exact matching splits.

    Values are grouped under Spark's ``UNICODE_CI`` collation after trimming
    surrounding white space: case differs, composed and decomposed accents,
    and leading or trailing spaces all fall into one group. The group is
    named by its most used spelling (ties by code points). Only the few
    distinct region values reach the grouping, after one partial aggregate.
    """
    lines = all_clean_lines(spark, base_dir, ("region",)).filter(F.col("region").isNotNull())
    per_value = lines.groupBy("region").agg(F.count(F.lit(1)).alias("n_lines"))
    keyed = per_value.withColumn("group_key", F.collate(strip_space("region"), "UNICODE_CI"))
    groups = keyed.groupBy("group_key").agg(
        F.min(F.struct((-F.col("n_lines")).alias("n"), "region"))["region"].alias("region_group"),
        F.sum("n_lines").alias("group_lines"),
        F.count(F.lit(1)).alias("group_spellings"),
    )
    return keyed.join(groups, "group_key").select(
        "region", "region_group", "n_lines", "group_lines", F.col("group_spellings").cast("bigint")
    )

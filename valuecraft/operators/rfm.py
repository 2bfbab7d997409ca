"""Per-account aggregates over clean lines: recency, frequency, revenue and friends.

All of them are single ``groupBy`` aggregations with algebraic functions
(max, count, sum), so Spark aggregates partially on the map side before the
shuffle: a wholesale account with a tenth of all lines sends one partial row
per task, not its lines. The recency anchor is the maximum over the
per-account table (one more tiny aggregate) and reaches the accounts
as a literal, or, per region, through a join with one row per region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.functions.columns import elapsed_days, ntz_literal
from valuecraft.operators.cleaning import ts_in_window
from valuecraft.sources.sinks import checkpointed

REVENUE_TYPE = "decimal(38,4)"


def revenue_sum(col: str = "amount"):
    """Sum of the non-null amounts, 0 when all are null, as decimal(38,4)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(REVENUE_TYPE)


def account_activity(
    lines: DataFrame,
    key: str = "order_id",
    partition_cols: Sequence[str] = (),
    feature_window: tuple | None = None,
    label_window: tuple | None = None,
    distinct_col: str | None = None,
) -> DataFrame:
    """``(partition..., key, last_ts, frequency, revenue[, window_lines, window_revenue])``.

    ``frequency`` counts lines with a time (lines, not distinct orders);
    with ``distinct_col`` it counts distinct values of that column instead
    (orders, when the lines carry an order number).
    With ``feature_window`` the three metrics use only lines inside it and
    only accounts with such a line are kept. With ``label_window`` the same
    pass also sums each account's revenue inside that window
    (``window_revenue`` is null for accounts without a line there), so one
    aggregation serves features and label alike.
    """
    feat = ts_in_window(*feature_window) if feature_window is not None else F.lit(True)
    if distinct_col is None:
        frequency = F.count(F.when(feat, F.col("ts")))
    else:
        frequency = F.count_distinct(F.when(feat & F.col("ts").isNotNull(), F.col(distinct_col)))
    aggs = [
        F.max(F.when(feat, F.col("ts"))).alias("last_ts"),
        frequency.alias("frequency"),
        F.coalesce(F.sum(F.when(feat, F.col("amount"))), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        F.count_if(feat).alias("_feature_lines"),
    ]
    if label_window is not None:
        label = ts_in_window(*label_window)
        aggs += [
            F.count_if(label).alias("window_lines"),
            F.coalesce(F.sum(F.when(label, F.col("amount"))), F.lit(0)).cast(REVENUE_TYPE).alias("_window_sum"),
        ]
    out = lines.filter(F.col(key).isNotNull()).groupBy(*partition_cols, key).agg(*aggs)
    if feature_window is not None:
        out = out.filter(F.col("_feature_lines") > 0)
    if label_window is not None:
        out = out.withColumn(
            "window_revenue", F.when(F.col("window_lines") > 0, F.col("_window_sum"))
        ).drop("_window_sum")
    return out.drop("_feature_lines")


def with_recency(activity: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``recency``: whole days from each account's last time to its partition's latest time.

    ``activity`` is read twice and should be a stored table.
    """
    latest = activity.groupBy(*partition_cols).agg(F.max("last_ts").alias("anchor"))
    if partition_cols:
        joined = activity.join(F.broadcast(latest), list(partition_cols), "left")
    else:
        anchor = latest.first()["anchor"]
        joined = activity.withColumn("anchor", F.lit(None).cast("timestamp_ntz") if anchor is None else ntz_literal(anchor))
    return joined.withColumn("recency", elapsed_days("last_ts", "anchor"))


def rfm_metrics(
    lines: DataFrame,
    key: str = "order_id",
    partition_cols: Sequence[str] = (),
    feature_window: tuple | None = None,
    label_window: tuple | None = None,
) -> DataFrame:
    """``(partition..., key, recency, frequency, revenue[, window_revenue])`` per account.

    The per-account activity is checkpointed to the shared checkpoint folder:
    it is far smaller than the lines, it feeds both the anchor and the
    result, and the cut lineage keeps a lost executor from replaying the
    line scan and both shuffles.
    """
    activity = checkpointed(account_activity(lines, key, partition_cols, feature_window, label_window))
    out = with_recency(activity, partition_cols)
    extra = ["window_revenue"] if label_window is not None else []
    return out.select(*partition_cols, key, "recency", "frequency", "revenue", *extra)


def last_purchase(lines: DataFrame, key: str = "order_id") -> DataFrame:
    """Latest order time per non-null key (null when none of its lines has a time)."""
    return lines.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max("ts").alias("last_ts"))


def window_revenue(lines_in_window: DataFrame, key: str = "order_id") -> DataFrame:
    """Revenue per account over lines already cut to a window; only accounts with a line appear."""
    return (
        lines_in_window.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(revenue_sum().alias("window_revenue"))
    )


def lifetime_summary(lines: DataFrame, period_end, key: str = "order_id") -> DataFrame:
    """Repeat-purchase summary over purchase days up to ``period_end`` (inclusive, by date).

    frequency = purchase days - 1; recency = days from first to last purchase
    day; t = days from the first purchase day to ``period_end``;
    monetary_value = mean daily total over the days after the first, 0 when
    there is none. Two aggregations: by (key, day), then by key.
    """
    end_day = F.to_date(ntz_literal(period_end))
    days = (
        lines.filter(F.col(key).isNotNull() & F.col("ts").isNotNull())
        .withColumn("day", F.to_date("ts"))
        .filter(F.col("day") <= end_day)
        .groupBy(key, "day")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("day_total"))
    )
    per_key = days.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("day_total").alias("total"),
        F.min_by("day_total", "day").alias("first_total"),
    )
    repeat = F.col("n_days") - 1
    return per_key.select(
        key,
        repeat.cast("bigint").alias("frequency"),
        F.datediff("last_day", "first_day").cast("bigint").alias("recency"),
        F.datediff(end_day, "first_day").cast("bigint").alias("t"),
        F.when(repeat > 0, (F.col("total") - F.col("first_total")).cast("double") / repeat)
        .otherwise(F.lit(0.0))
        .alias("monetary_value"),
    )

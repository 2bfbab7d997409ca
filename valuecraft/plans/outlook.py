"""Looking ahead: expected repeat purchases, and whether the model still fits what is asked of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_REGION, LIFETIME_PERIOD_END
from valuecraft.functions.columns import ntz_literal
from valuecraft.operators import repeat_purchases
from valuecraft.operators.distributions import compare_distributions
from valuecraft.operators.rfm import lifetime_summary
from valuecraft.plans.lines import all_clean_lines
from valuecraft.plans.modeling import feature_table
from valuecraft.plans.scoring import parse_requests
from valuecraft.sources.sinks import checkpointed

# Time that the source writes when it knows none.
PLACEHOLDER = dt.datetime(1900, 1, 1)

# Features that a scoring request states itself.
REQUESTED = ("recency", "frequency", "revenue", "segment_code")


def repeat_purchase_forecast(spark: SparkSession, base_dir: str, period_end: dt.datetime = LIFETIME_PERIOD_END, days: int = 182) -> DataFrame:
    """Per account, the probability that it is still active at ``period_end`` and the purchase days expected in the ``days`` after it."""
    lines = all_clean_lines(spark, base_dir, ("order_id", "ts", "amount")).where(F.col("ts") != ntz_literal(PLACEHOLDER))
    summary = checkpointed(lifetime_summary(lines, period_end).drop("monetary_value"))
    return repeat_purchases.forecast(summary, repeat_purchases.fit(summary), days)


def request_drift(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """How far the values of scoring requests are from those of the accounts the model learns from, per feature."""
    exact = [F.col(c).cast("decimal(24,4)").alias(c) for c in REQUESTED]
    accounts = feature_table(spark, base_dir, region).select(F.lit(True).alias("first"), *exact)
    requests = parse_requests(spark, base_dir).where("error IS NULL").select(F.lit(False).alias("first"), *exact)
    values = accounts.unionByName(requests).unpivot("first", list(REQUESTED), "feature", "x")
    features = spark.createDataFrame([(f,) for f in REQUESTED], "feature string")
    found = features.join(compare_distributions(values), "feature", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return found.select(
        "feature", count("n_first").alias("n_accounts"), count("n_second").alias("n_requests"), F.col("mean_first").alias("mean_accounts"), F.col("mean_second").alias("mean_requests"), "distance"
    )

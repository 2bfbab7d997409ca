"""Six-month lifetime value, its three-class label and the reports built on it.

The label job reads the region's lines once: one aggregation per account
yields the RFM metrics and the label-window revenue together. The cap is
the upper Tukey fence of the active accounts' window revenue (exact
quartiles), applied before the zero-fill, and the classes come from the
deterministic one-dimensional k-means.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecraft.config import (
    DEFAULT_REGION,
    FEATURE_WINDOW,
    LABEL_WINDOW,
    LTV_K,
    RFM_K,
    SCATTER_LIMIT,
    SEGMENT_NAMES,
    WHISKER,
)
from valuecraft.functions.columns import ntz_literal, segment_code
from valuecraft.operators.rfm import revenue_sum, with_recency
from valuecraft.operators import describe as D
from valuecraft.operators.kmeans1d import fit_kmeans_1d, literal_rank
from valuecraft.operators.quantiles import exact_quantiles
from valuecraft.plans.lines import window_revenue_table
from valuecraft.plans.segments import (
    SEGMENT_COLUMNS,
    apply_metric_clusters,
    fit_metric_clusters,
    region_lines,
    rfm_segments,
    score_segments,
    segments_from_lines,
)
from valuecraft.sources.sinks import checkpointed, write_and_read

LABEL_COLUMNS = (*SEGMENT_COLUMNS, "ltv", "ltv_cluster")
NUMERIC_LABEL_COLUMNS = (
    "recency",
    "recency_cluster",
    "frequency",
    "frequency_cluster",
    "revenue",
    "revenue_cluster",
    "overall_score",
    "segment_code",
    "ltv",
    "ltv_cluster",
)


def tukey_cap(window_rev: DataFrame, value_col: str = "window_revenue", whisker: float = WHISKER) -> dict | None:
    """Exact Q1, Q3 and cap = Q3 + whisker x (Q3 - Q1) over the non-null values; None when there are none."""
    q = exact_quantiles(window_rev, value_col, (0.25, 0.75)).get(())
    if q is None:
        return None
    q1, q3 = q["q"]
    return {"n": q["n"], "q1": q1, "q3": q3, "cap": q3 + whisker * (q3 - q1)}


def capped(value: str, cap: float | None):
    """The value as a double, lowered to ``cap`` when above it; values below, negatives included, stay."""
    x = F.col(value).cast("double")
    if cap is None:
        return x
    return F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)


def label_table(
    lines: DataFrame,
    label_window: tuple = LABEL_WINDOW,
    feature_window: tuple | None = None,
    k: int = RFM_K,
    ltv_k: int = LTV_K,
    name: str = "ltv_labels",
    root: str | None = None,
) -> tuple[DataFrame, dict]:
    """Segments plus ``ltv`` and ``ltv_cluster`` for already-cut clean lines; writes and returns the table.

    Returns ``(table, model)`` where ``model`` holds the RFM fits, the cap
    and the lifetime-value fit.
    """
    segments, fits, rfm = segments_from_lines(lines, (), k, feature_window=feature_window, label_window=label_window)
    try:
        seg = segments.persist(StorageLevel.MEMORY_AND_DISK)
        cap = tukey_cap(seg.filter(F.col("window_revenue").isNotNull()))
        cap_value = cap["cap"] if cap else None
        with_ltv = seg.withColumn("ltv", F.coalesce(capped("window_revenue", cap_value), F.lit(0.0)))
        ltv_fit = fit_kmeans_1d(with_ltv, "ltv", ltv_k).get((), {}).get(ltv_k)
        labelled = with_ltv.withColumn("ltv_cluster", literal_rank(F.col("ltv"), ltv_fit))
        table = write_and_read(labelled.select(*LABEL_COLUMNS), name, root)
        seg.unpersist()
    finally:
        rfm.unpersist()
    return table, {"rfm": fits, "cap": cap, "ltv": ltv_fit}


def ltv_labels(
    spark: SparkSession,
    base_dir: str,
    region: str = DEFAULT_REGION,
    label_window: tuple = LABEL_WINDOW,
    output_root: str | None = None,
) -> DataFrame:
    """RFM segments of one region with six-month lifetime value and its class; writes the labelled table."""
    table, _ = label_table(region_lines(spark, base_dir, region), label_window, root=output_root)
    return table


def feature_window_labels(
    spark: SparkSession,
    base_dir: str,
    region: str = DEFAULT_REGION,
    feature_window: tuple = FEATURE_WINDOW,
    label_window: tuple = LABEL_WINDOW,
    output_root: str | None = None,
) -> DataFrame:
    """Leak-free labels: features from the feature window only, label from the later label window."""
    both = (min(feature_window[0], label_window[0]), max(feature_window[1], label_window[1]))
    lines = region_lines(spark, base_dir, region, window=both)
    table, _ = label_table(lines, label_window, feature_window, name="feature_window_labels", root=output_root)
    return table


def window_revenue_rows(spark: SparkSession, base_dir: str, region: str, label_window: tuple) -> DataFrame:
    """Active accounts' label-window revenue (the raw lifetime value)."""
    return window_revenue_table(spark, base_dir, region, *label_window)


def winsorize_ltv(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, label_window: tuple = LABEL_WINDOW
) -> DataFrame:
    """Window revenue per active account with its capped value and the cap; no row is dropped."""
    rev = checkpointed(window_revenue_rows(spark, base_dir, region, label_window))
    cap = tukey_cap(rev)
    cap_value = cap["cap"] if cap else None
    return rev.select(
        "order_id",
        "window_revenue",
        capped("window_revenue", cap_value).alias("capped"),
        F.lit(cap_value).cast("double").alias("cap"),
    )


def approx_ltv_cap(
    spark: SparkSession,
    base_dir: str,
    region: str = DEFAULT_REGION,
    label_window: tuple = LABEL_WINDOW,
    accuracy: int = 10_000,
) -> DataFrame:
    """Cap from sketch quartiles (bounded memory), with the exact number of accounts above it."""
    rev = window_revenue_rows(spark, base_dir, region, label_window)
    stats = rev.agg(
        F.count("window_revenue").alias("n_active"),
        F.percentile_approx(F.col("window_revenue").cast("double"), [0.25, 0.75], accuracy).alias("q"),
    )
    with_cap = stats.select(
        "n_active",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
    ).withColumn("cap", F.col("q3") + F.lit(WHISKER) * (F.col("q3") - F.col("q1")))
    above = rev.crossJoin(F.broadcast(with_cap.select("cap"))).agg(
        F.count_if(F.col("window_revenue").cast("double") > F.col("cap")).alias("n_capped")
    )
    return with_cap.crossJoin(above).select("n_active", "q1", "q3", "cap", F.col("n_capped").cast("bigint"))


def ltv_histogram(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, label_window: tuple = LABEL_WINDOW, bins: int = 20
) -> DataFrame:
    """Equal-width histograms of window revenue before and after capping."""
    w = winsorize_ltv(spark, base_dir, region, label_window)
    raw = w.select(F.lit("raw").alias("stage"), F.col("window_revenue").cast("double").alias("value"))
    cap = w.select(F.lit("capped").alias("stage"), F.col("capped").alias("value"))
    return D.histogram(raw.unionByName(cap), "stage", "value", bins)


def ltv_box_stats(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, label_window: tuple = LABEL_WINDOW
) -> DataFrame:
    """Box-plot numbers of window revenue before and after capping."""
    w = winsorize_ltv(spark, base_dir, region, label_window)
    raw = w.select(F.lit("raw").alias("stage"), F.col("window_revenue").cast("double").alias("value"))
    cap = w.select(F.lit("capped").alias("stage"), F.col("capped").alias("value"))
    return D.box_stats(spark, raw.unionByName(cap), "stage", "value", WHISKER)


# ---------------------------------------------------------------------------
# Reports over the labelled table


def labelled(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """The labelled accounts of one region (computed and written by :func:`ltv_labels`)."""
    return ltv_labels(spark, base_dir, region)


def ltv_clusters(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Lifetime value and its class per account."""
    return labelled(spark, base_dir, region).select("order_id", "ltv", "ltv_cluster")


def cluster_profile(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Count, mean, spread, quartiles and range of each metric within each of its clusters."""
    table = labelled(spark, base_dir, region)
    pairs = (("recency", "recency_cluster"), ("frequency", "frequency_cluster"), ("revenue", "revenue_cluster"), ("ltv", "ltv_cluster"))
    long_df = None
    for metric, cluster in pairs:
        part = table.filter(F.col(cluster).isNotNull()).select(
            F.lit(metric).alias("metric"), F.col(cluster).alias("cluster"), F.col(metric).cast("decimal(38,10)").alias("value")
        )
        long_df = part if long_df is None else long_df.unionByName(part)
    stats = D.describe_long(long_df, ["metric", "cluster"], exact_type="decimal(38,10)")
    rows = [
        (m, c, s["n"], s["mean"], s["std"], s["min"], *s["q"], s["max"]) for (m, c), s in sorted(stats.items())
    ]
    schema = (
        "metric string, cluster int, n bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def segment_scatter(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, limit: float = SCATTER_LIMIT
) -> DataFrame:
    """(segment, overall score, ltv) points below the cut-off, counted; training never sees the cut."""
    table = labelled(spark, base_dir, region)
    return (
        table.filter(F.col("ltv") < F.lit(float(limit)))
        .groupBy("segment", "overall_score", "ltv")
        .agg(F.count(F.lit(1)).alias("n_accounts"))
    )


def ltv_by_segment(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Accounts, mean lifetime value and class counts per value segment."""
    table = labelled(spark, base_dir, region)
    return table.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.avg("ltv").alias("mean_ltv"),
        *[F.count_if(F.col("ltv_cluster") == c).alias(f"n_class{c}") for c in range(3)],
    )


def with_segment_code(df: DataFrame) -> DataFrame:
    """Add ``segment_code`` (Low 0, Mid 1, High 2) next to the segment name."""
    return df.withColumn("segment_code", segment_code("segment", strict=False))


def correlation_matrix(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric label columns (long form)."""
    table = with_segment_code(labelled(spark, base_dir, region))
    return correlations(table, NUMERIC_LABEL_COLUMNS)


def correlations(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows where both are non-null (long form).

    All pairs come from one aggregation of centred moments, which stay
    accurate for large values. The diagonal is 1 wherever the column varies.
    Null when fewer than two rows have both values or either side is
    constant there.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    moments = []
    for a, b in pairs:
        x, y = (F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(c).cast("double")) for c in (a, b))
        moments.append(F.array(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)))
    out = {}
    for (a, b), (both, var_a, var_b) in zip(pairs, df.agg(*moments).first()):
        value = max(-1.0, min(1.0, both / (var_a * var_b) ** 0.5)) if var_a and var_b else None
        out[(a, b)] = out[(b, a)] = value
    return df.sparkSession.createDataFrame([(a, b, out[(a, b)]) for a in cols for b in cols], "col_a string, col_b string, corr double")


def label_correlations(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Columns ranked by correlation with the lifetime-value class, largest first, nulls last."""
    corr = correlation_matrix(spark, base_dir, region).filter(F.col("col_b") == "ltv_cluster")
    order = Window.orderBy(F.desc_nulls_last("corr"), F.asc("col_a"))
    # Ten rows: one per column of the labelled table.
    return corr.select(
        F.row_number().over(order).cast("int").alias("position"), F.col("col_a").alias("column_name"), "corr"
    )


def score_profile(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Mean recency, frequency and revenue per overall score."""
    seg = rfm_segments(spark, base_dir, region)
    return (
        seg.filter(F.col("overall_score").isNotNull())
        .groupBy("overall_score")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.avg("recency").cast("double").alias("mean_recency"),
            F.avg("frequency").cast("double").alias("mean_frequency"),
            F.avg("revenue").cast("double").alias("mean_revenue"),
        )
    )


def segment_summary(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Size, share and mean metrics of each value segment."""
    seg = rfm_segments(spark, base_dir, region)
    total = seg.count()
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        (F.count(F.lit(1)) / F.lit(total)).alias("share"),
        F.avg("recency").cast("double").alias("mean_recency"),
        F.avg("frequency").cast("double").alias("mean_frequency"),
        F.avg("revenue").cast("double").alias("mean_revenue"),
    )


def one_hot_segments(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Segment spread into three 0/1 indicator columns per account."""
    seg = rfm_segments(spark, base_dir, region)
    names = dict(zip(("is_low", "is_mid", "is_high"), SEGMENT_NAMES))
    return seg.select(
        "order_id",
        "segment",
        *[F.coalesce((F.col("segment") == F.lit(v)).cast("int"), F.lit(0)).alias(k) for k, v in names.items()],
    )


def segment_transitions(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, split_at=LABEL_WINDOW[0]
) -> DataFrame:
    """Accounts moving between segments from the state before ``split_at`` to the state over all history.

    One aggregation over the region's lines yields both states per account
    (all lines, and lines timed before ``split_at``); each state then gets
    its own anchor and clusters, and the two segment columns are counted
    together.
    """
    lines = region_lines(spark, base_dir, region)
    before_cond = F.col("ts") < ntz_literal(split_at)
    activity = checkpointed(
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("ts").alias("frequency"),
            revenue_sum().alias("revenue"),
            F.max(F.when(before_cond, F.col("ts"))).alias("b_last_ts"),
            F.count(F.when(before_cond, F.col("ts"))).alias("b_frequency"),
            F.coalesce(F.sum(F.when(before_cond, F.col("amount"))), F.lit(0)).cast("decimal(38,4)").alias("b_revenue"),
        )
    )
    states = {
        "after": activity.select("order_id", "last_ts", "frequency", "revenue"),
        "before": activity.filter(F.col("b_frequency") > 0).select(
            "order_id",
            F.col("b_last_ts").alias("last_ts"),
            F.col("b_frequency").alias("frequency"),
            F.col("b_revenue").alias("revenue"),
        ),
    }
    segs = {}
    for name, act in states.items():
        rfm = with_recency(act).select("order_id", "recency", "frequency", "revenue").persist(StorageLevel.MEMORY_AND_DISK)
        fits = fit_metric_clusters(rfm)
        segs[name] = write_and_read(score_segments(apply_metric_clusters(rfm, fits)).select("order_id", "segment"), f"segments_{name}")
        rfm.unpersist()
    pairs = segs["after"].withColumnRenamed("segment", "segment_after").join(
        segs["before"].withColumnRenamed("segment", "segment_before"), "order_id", "left"
    )
    return pairs.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("n_accounts"))

"""RFM tables, ordered cluster scores and value segments.

The line table is shuffled once by ``line_id`` (copies collapse) and once,
partially aggregated, by account; everything after that works on the
per-account table, which is persisted while the clusters are fitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.config import DEFAULT_REGION, RFM_K
from valuecraft.functions.columns import overall_score, value_segment
from valuecraft.operators.cleaning import clean_lines, region_is, ts_in_window
from valuecraft.operators.kmeans1d import Fit, fit_kmeans_1d, fits_frame, literal_rank, rank_expr
from valuecraft.operators.rfm import last_purchase, rfm_metrics
from valuecraft.sources.sinks import write_and_read
from valuecraft.sources.tables import read_order_lines

METRICS = ("recency", "frequency", "revenue")
# Recency is ranked descending (0 = longest inactive); the others ascending.
DESCENDING = {"recency": True, "frequency": False, "revenue": False, "ltv": False}
SEGMENT_COLUMNS = (
    "order_id",
    "recency",
    "recency_cluster",
    "frequency",
    "frequency_cluster",
    "revenue",
    "revenue_cluster",
    "overall_score",
    "segment",
)
LINE_COLUMNS_FOR_RFM = ("order_id", "ts", "amount")


def region_lines(
    spark: SparkSession,
    base_dir: str,
    region: str | None = DEFAULT_REGION,
    window: tuple | None = None,
    columns: Sequence[str] = LINE_COLUMNS_FOR_RFM,
    keep_copies: bool = False,
) -> DataFrame:
    """Clean lines of one region (all regions when ``region`` is None), optionally inside a window."""
    cond: Column | None = None
    if region is not None:
        cond = region_is(region)
    if window is not None:
        w = ts_in_window(*window)
        cond = w if cond is None else cond & w
    return clean_lines(read_order_lines(spark, base_dir), cond, tuple(columns), keep_copies)


def metric_values(rfm: DataFrame, partition_cols: Sequence[str] = (), metrics: Sequence[str] = METRICS) -> DataFrame:
    """Long form ``(partition..., metric, value)`` of the per-account metrics, exact decimals."""
    wide = rfm.select(*partition_cols, "order_id", *[F.col(m).cast("decimal(38,4)").alias(m) for m in metrics])
    return wide.unpivot([*partition_cols, "order_id"], list(metrics), "metric", "value")


def fit_metric_clusters(
    rfm: DataFrame, partition_cols: Sequence[str] = (), k: int = RFM_K, metrics: Sequence[str] = METRICS
) -> dict[tuple, Fit]:
    """One k-means fit per (partition..., metric); keys are ``(*partition, metric)``."""
    fits = fit_kmeans_1d(metric_values(rfm, partition_cols, metrics), "value", k, [*partition_cols, "metric"])
    return {g: per_k[k] for g, per_k in fits.items()}


def _model_rows_schema(rfm: DataFrame, partition_cols: Sequence[str], metrics: Sequence[str]) -> T.StructType:
    fields = [rfm.schema[c] for c in partition_cols]
    for m in metrics:
        fields += [
            T.StructField(f"{m}_mids", T.ArrayType(T.DoubleType())),
            T.StructField(f"{m}_ranks", T.ArrayType(T.IntegerType())),
            T.StructField(f"{m}_n", T.IntegerType()),
        ]
    return T.StructType(fields)


def apply_metric_clusters(
    rfm: DataFrame, fits: dict[tuple, Fit], partition_cols: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Add ``{metric}_cluster`` for each metric using fitted models.

    Without partitions the centres are inlined as literals. With partitions
    the models form one row per partition and go to every task, so that the
    accounts of a large partition are not gathered in one.
    """
    if not partition_cols:
        return rfm.withColumns(
            {f"{m}_cluster": literal_rank(F.col(m), fits.get((m,)), DESCENDING[m]) for m in metrics}
        )
    keys = sorted({g[:-1] for g in fits}, key=repr)
    rows = []
    for p in keys:
        row = list(p)
        for m in metrics:
            f = fits.get((*p, m))
            if f is None:
                row += [None, None, None]
            else:
                row += [f.midpoints, [r if r is not None else -1 for r in f.ranks], f.n_ranked]
        rows.append(tuple(row))
    models = rfm.sparkSession.createDataFrame(rows, _model_rows_schema(rfm, partition_cols, metrics))
    joined = rfm.join(F.broadcast(models), list(partition_cols), "left")
    out = joined.withColumns(
        {
            f"{m}_cluster": rank_expr(F.col(m), F.col(f"{m}_mids"), F.col(f"{m}_ranks"), F.col(f"{m}_n"), DESCENDING[m])
            for m in metrics
        }
    )
    return out.drop(*[f"{m}_{s}" for m in metrics for s in ("mids", "ranks", "n")])


def score_segments(clustered: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add the overall score (sum of the three ranks) and the value segment.

    Columns beyond the segment table's (a window revenue, say) are kept at the end.
    """
    scored = clustered.withColumn(
        "overall_score", overall_score("recency_cluster", "frequency_cluster", "revenue_cluster")
    ).withColumn("segment", value_segment("overall_score"))
    extra = [c for c in clustered.columns if c not in (*partition_cols, *SEGMENT_COLUMNS)]
    return scored.select(*partition_cols, *SEGMENT_COLUMNS, *extra)


def segments_from_lines(
    lines: DataFrame,
    partition_cols: Sequence[str] = (),
    k: int = RFM_K,
    feature_window: tuple | None = None,
    label_window: tuple | None = None,
) -> tuple[DataFrame, dict[tuple, Fit], DataFrame]:
    """Segment table for already-cut clean lines (see :func:`rfm_metrics` for the windows).

    Returns ``(segments, fits, rfm)``; ``rfm`` is persisted and the caller
    unpersists it once ``segments`` has been written.
    """
    rfm = rfm_metrics(
        lines, partition_cols=partition_cols, feature_window=feature_window, label_window=label_window
    ).persist(StorageLevel.MEMORY_AND_DISK)
    fits = fit_metric_clusters(rfm, partition_cols, k)
    segments = score_segments(apply_metric_clusters(rfm, fits, partition_cols), partition_cols)
    return segments, fits, rfm


def materialized_segments(lines: DataFrame, name: str, partition_cols: Sequence[str] = (), k: int = RFM_K, root=None):
    """Compute, write and re-read a segment table; returns ``(table, fits)``."""
    segments, fits, rfm = segments_from_lines(lines, partition_cols, k)
    try:
        return write_and_read(segments, name, root), fits
    finally:
        rfm.unpersist()


# ---------------------------------------------------------------------------
# Jobs


def rfm_table(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Recency, frequency and revenue per account of one region, before clustering."""
    return rfm_metrics(region_lines(spark, base_dir, region))


def last_purchase_table(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Latest order time per account of one region."""
    return last_purchase(region_lines(spark, base_dir, region, columns=("order_id", "ts"), keep_copies=True))


def rfm_segments(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = RFM_K, output_root: str | None = None
) -> DataFrame:
    """Value segment of every account of one region; writes and returns the segment table."""
    table, _ = materialized_segments(region_lines(spark, base_dir, region), "rfm_segments", k=k, root=output_root)
    return table


def rfm_all_regions(spark: SparkSession, base_dir: str, k: int = RFM_K, output_root: str | None = None) -> DataFrame:
    """The segment job for every stored region value at once, each with its own anchor and clusters."""
    lines = region_lines(spark, base_dir, None, columns=("region", "order_id", "ts", "amount")).filter(
        F.col("region").isNotNull()
    )
    table, _ = materialized_segments(lines, "rfm_all_regions", ("region",), k, output_root)
    return table


def _single_metric_clusters(spark, base_dir, region, metric, k) -> DataFrame:
    rfm = rfm_metrics(region_lines(spark, base_dir, region)).persist(StorageLevel.MEMORY_AND_DISK)
    fits = fit_metric_clusters(rfm, (), k, (metric,))
    out = apply_metric_clusters(rfm.select("order_id", metric), fits, (), (metric,))
    return write_and_read(out.select("order_id", metric, f"{metric}_cluster"), f"{metric}_clusters")


def recency_clusters(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = RFM_K) -> DataFrame:
    """Recency and its cluster rank (0 = longest inactive) per account of one region."""
    return _single_metric_clusters(spark, base_dir, region, "recency", k)


def frequency_clusters(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = RFM_K) -> DataFrame:
    """Frequency and its cluster rank (3 = most lines) per account of one region."""
    return _single_metric_clusters(spark, base_dir, region, "frequency", k)


def revenue_clusters(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = RFM_K) -> DataFrame:
    """Revenue and its cluster rank (3 = highest) per account of one region."""
    return _single_metric_clusters(spark, base_dir, region, "revenue", k)


def kmeans_fit(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = RFM_K) -> DataFrame:
    """Fitted centres of each RFM metric: one row per (metric, cluster_rank)."""
    rfm = rfm_metrics(region_lines(spark, base_dir, region)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_kmeans_1d(metric_values(rfm), "value", k, ["metric"])
        frame = fits_frame(spark, fits, [T.StructField("metric", T.StringType())])
        return frame.select("metric", "cluster_rank", "centre", "n_values", "sse")
    finally:
        rfm.unpersist()


def elbow_curve(
    spark: SparkSession,
    base_dir: str,
    region: str = DEFAULT_REGION,
    ks: Sequence[int] = tuple(range(1, 10)),
    max_iter: int = 1000,
) -> DataFrame:
    """Total squared error of each metric's clustering for every k, so an analyst can pick k."""
    rfm = rfm_metrics(region_lines(spark, base_dir, region)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_kmeans_1d(metric_values(rfm), "value", list(ks), ["metric"], max_iter=max_iter)
        rows = [(g[0], k, f.total_sse) for g, per_k in fits.items() for k, f in per_k.items()]
        schema = "metric string, k int, sse double"
        return spark.createDataFrame(rows, schema)
    finally:
        rfm.unpersist()


def kmeans_assign(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = RFM_K) -> DataFrame:
    """Every (region, account) placed on the RFM scales fitted in one reference region.

    One pass over the lines gives the metrics of every (region, account),
    each region with its own anchor; the reference region's rows are the
    same as its own RFM table, so the centres are fitted on them and applied
    to all rows as literals.
    """
    lines = region_lines(spark, base_dir, None, columns=("region", "order_id", "ts", "amount")).filter(
        F.col("region").isNotNull()
    )
    allr = rfm_metrics(lines, partition_cols=("region",))
    ref = allr.filter(region_is(region)).drop("region").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_metric_clusters(ref, (), k)
    finally:
        ref.unpersist()
    out = apply_metric_clusters(allr, fits, ())
    return out.select("region", "order_id", "recency_cluster", "frequency_cluster", "revenue_cluster")

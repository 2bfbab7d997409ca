"""Scores of class predictions: accuracy, R², per-class report and confusion matrix.

Each metric is one small aggregate over ``(split, label, prediction)``; the
per-class report collects at most classes² counts to finish on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLITS = ("train", "test")


def _splits_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def accuracy_by_split(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(split, n_rows, accuracy)`` for both splits; accuracy is null for an empty split."""
    agg = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias("accuracy"),
    )
    return _splits_frame(df.sparkSession).join(agg, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "accuracy"
    )


def r_squared_by_split(df: DataFrame, label: str = "label", prediction: str = "prediction", with_rows: bool = False) -> DataFrame:
    """``(split[, n_rows], r_squared)``: 1 - SSE / SST around the split's own mean label; null when SST is 0."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
    )
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r_squared")
    cols = ["split"]
    if with_rows:
        cols.append(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    return _splits_frame(df.sparkSession).join(agg, "split", "left").select(*cols, r2)


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction", classes=(0, 1, 2)) -> DataFrame:
    """Counts by (split, label, prediction) over the full class grid, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(s, a, b) for s in SPLITS for a in classes for b in classes], "split string, label int, prediction int"
    )
    counts = df.groupBy("split", F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, ["split", "label", "prediction"], "left").select(
        "split", "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
    )


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F-score and support per class, then accuracy, macro and weighted averages.

    Classes are every value seen as label or prediction; a zero denominator gives 0.
    """
    spark = df.sparkSession
    cells = df.groupBy(F.col(label).cast("int").alias("a"), F.col(prediction).cast("int").alias("p")).count().collect()
    count = {(r["a"], r["p"]): r["count"] for r in cells}
    classes = sorted({a for a, _ in count} | {p for _, p in count})
    total = sum(count.values())
    rows = []
    per = []
    for c in classes:
        tp = count.get((c, c), 0)
        predicted = sum(v for (a, p), v in count.items() if p == c)
        actual = sum(v for (a, p), v in count.items() if a == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else 0.0
        f1 = 2 * precision * recall / (precision + recall) if (precision + recall) else 0.0
        per.append((precision, recall, f1, actual))
        rows.append((str(c), precision, recall, f1, actual))
    correct = sum(v for (a, p), v in count.items() if a == p)
    acc = correct / total if total else 0.0
    rows.append(("accuracy", acc, acc, acc, total))
    if per:
        k = len(per)
        rows.append(("macro avg", *[sum(x[i] for x in per) / k for i in range(3)], total))
        w = [sum(x[i] * x[3] for x in per) / total if total else 0.0 for i in range(3)]
        rows.append(("weighted avg", *w, total))
    return spark.createDataFrame(rows, "row_name string, precision double, recall double, f1 double, support bigint")

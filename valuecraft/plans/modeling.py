"""Training table, split, class models and their scores.

The models are MLlib estimators on the eight unscaled features of the
labelled accounts. Where MLlib's algorithm differs from the usual
single-machine library, the estimator below is the nearest MLlib form:

* softmax boosted trees -> :mod:`valuecraft.operators.boosting` (MLlib's own
  GBT is binary only);
* trees without a limit on depth or cuts, and forests of them ->
  :mod:`valuecraft.operators.trees` (MLlib stops at depth 30 and at a fixed
  number of bins);
* logistic regression with C = 1 -> ``regParam = 1 / (C n)``, no feature
  standardization, so the objective is the same penalized log-loss;
* linear SVM with C = 1 -> ``LinearSVC`` (hinge loss) per class with
  ``regParam = 1 / (C n)``;
* RBF-kernel SVM -> random Fourier features (Rahimi and Recht, 2007) with
  γ = 1 / (8 x pooled variance of the train features), then the linear SVM;
* one-hidden-layer network -> ``MultilayerPerceptronClassifier`` (sigmoid
  hidden units, softmax output, L-BFGS) on unscaled inputs.

Train and test follow a hash of the key, so the split does not depend on
partitioning or on the rows around an account.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_REGION, SPLIT_SEED, TEST_SHARE, scratch_dir, table_path
from valuecraft.functions.columns import hash_fraction_bucket, segment_code
from valuecraft.operators import evaluation as E
from valuecraft.operators.boosting import SoftmaxTrees
from valuecraft.operators.knn import knn_vote
from valuecraft.operators.trees import predict_by_trees
from valuecraft.plans.labels import label_table
from valuecraft.plans.segments import region_lines
from valuecraft.sources.sinks import checkpointed, publish, published, source_name, write_and_read
from valuecraft.sources.storage import state_of

FEATURES = (
    "recency",
    "recency_cluster",
    "frequency",
    "frequency_cluster",
    "revenue",
    "revenue_cluster",
    "overall_score",
    "segment_code",
)
FEATURE_TABLE_COLUMNS = ("order_id", *FEATURES, "label")
MODEL_NAMES = (
    "logistic",
    "linear",
    "knn",
    "decision_tree",
    "linear_svm",
    "rbf_svm",
    "mlp",
    "random_forest",
    "gradient_boosting",
)
FOLDS = 5

# How the tree models differ: a forest's trees have samples of their own and try the square root of eight features.
TREES = {"decision_tree": {}, "random_forest": {"trees": 100, "tries": 2, "bootstrap": True}}


# ---------------------------------------------------------------------------
# Training table and split


def features_from_labels(labelled: DataFrame) -> DataFrame:
    """The eight features and the label per account with all four inputs present."""
    rows = labelled.filter(
        F.col("recency").isNotNull()
        & F.col("frequency").isNotNull()
        & F.col("revenue").isNotNull()
        & F.col("segment").isNotNull()
    )
    return rows.select(
        "order_id",
        "recency",
        "recency_cluster",
        "frequency",
        "frequency_cluster",
        F.col("revenue").cast("double").alias("revenue"),
        "revenue_cluster",
        "overall_score",
        segment_code("segment").alias("segment_code"),
        F.col("ltv_cluster").alias("label"),
    )


def labelled_model_inputs(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION):
    """Labelled table of one region and the fitted pieces behind it (RFM centres, cap, classes)."""
    return label_table(region_lines(spark, base_dir, region))


def feature_table(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Training table: eight numeric features and the class label per labelled account."""
    table, _ = labelled_model_inputs(spark, base_dir, region)
    return features_from_labels(table)


def split_of(key: str = "order_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'test' when md5('<seed>:<key>')'s first 8 hex digits mod 10000 fall below 10000 x share."""
    bucket = hash_fraction_bucket(f"{seed}:", key)
    return F.when(bucket < F.lit(int(round(10_000 * test_share))), F.lit("test")).otherwise(F.lit("train"))


def fold_of(key: str = "order_id", folds: int = FOLDS):
    """Fold number from md5('fold:<key>')'s first 8 hex digits, mod ``folds``."""
    return hash_fraction_bucket("fold:", key, folds).cast("int")


def train_test_split(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Each labelled account's split, by the seeded hash rule."""
    return feature_table(spark, base_dir, region).select("order_id", split_of().alias("split"))


def split_table(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Feature table with its split, persisted for repeated model fits."""
    return feature_table(spark, base_dir, region).withColumn("split", split_of())


# ---------------------------------------------------------------------------
# Rule-based scores (prediction = segment code) for the metric reports


def _rule_predictions(spark, base_dir, region) -> DataFrame:
    return split_table(spark, base_dir, region).withColumn("prediction", F.col("segment_code"))


def accuracy(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Share of correct predictions per split, for the segment-code baseline."""
    return E.accuracy_by_split(_rule_predictions(spark, base_dir, region))


def r_squared(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """R² of the segment-code baseline as a numeric prediction of the class id, per split."""
    return E.r_squared_by_split(_rule_predictions(spark, base_dir, region))


def classification_report(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Per-class precision, recall, F-score and support on the test split, for the baseline."""
    return E.classification_report(_rule_predictions(spark, base_dir, region).filter(F.col("split") == "test"))


def confusion_matrix(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Counts by actual and predicted class per split, for the baseline."""
    return E.confusion_matrix(_rule_predictions(spark, base_dir, region))


# ---------------------------------------------------------------------------
# Estimators


class RandomFourierFeatures(Transformer):
    """Maps the features to sqrt(2 / D) cos(W x + b), approximating an RBF kernel.

    W ~ N(0, 2γ) and b ~ U(0, 2π) are drawn once from a seeded generator;
    each Arrow batch is projected with one matrix product inside a pandas UDF.
    """

    def __init__(self, n_features: int, gamma: float, n_components: int = 200, seed: int = 7,
                 input_cols=FEATURES, output_col: str = "features"):
        super().__init__()
        rng = np.random.RandomState(seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, n_features))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
        self.input_cols = list(input_cols)
        self.output_col = output_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w, b = self.w, self.b
        scale = math.sqrt(2.0 / len(b))

        @F.pandas_udf("array<double>")
        def project(x: pd.Series) -> pd.Series:
            m = np.stack(x.to_numpy()) if len(x) else np.empty((0, w.shape[1]))
            z = np.cos(m @ w.T + b) * scale
            return pd.Series(list(z))

        xs = F.array(*[F.col(c).cast("double") for c in self.input_cols])
        return dataset.withColumn(self.output_col, array_to_vector(project(xs)))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def gbt_pipeline(max_depth: int = 3, step: float = 0.1, rounds: int = 100) -> SoftmaxTrees:
    """Boosted trees on the log-loss of all three classes together."""
    return SoftmaxTrees(FEATURES, classes=3, max_depth=max_depth, step=step, rounds=rounds)


def pooled_variance(train: DataFrame) -> float:
    """Population variance of all eight train feature values pooled together."""
    long_df = train.select(*[F.col(c).cast("double").alias(c) for c in FEATURES]).unpivot([], list(FEATURES), "f", "v")
    r = long_df.agg(F.var_pop("v").alias("var")).collect()[0]
    return float(r["var"] or 0.0)


def build_estimator(name: str, train: DataFrame, n_train: int):
    """The MLlib pipeline for one model family (see the module notes)."""
    reg = 1.0 / max(n_train, 1)
    if name == "gradient_boosting":
        return gbt_pipeline(3, 0.1, 100)
    if name == "boosted_multiclass":
        return gbt_pipeline(5, 0.1, 100)
    if name == "logistic":
        lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=200)
        return Pipeline(stages=[_assembler(), lr])
    if name == "linear":
        return Pipeline(stages=[_assembler(), LinearRegression(regParam=0.0, solver="auto")])
    if name == "linear_svm":
        svm = LinearSVC(regParam=reg, fitIntercept=True, standardization=False, maxIter=100)
        return Pipeline(stages=[_assembler(), OneVsRest(classifier=svm, parallelism=3)])
    if name == "rbf_svm":
        var = pooled_variance(train)
        gamma = 1.0 / (len(FEATURES) * var) if var > 0 else 1.0
        svm = LinearSVC(regParam=reg, fitIntercept=True, standardization=False, maxIter=100)
        return Pipeline(stages=[RandomFourierFeatures(len(FEATURES), gamma), OneVsRest(classifier=svm, parallelism=3)])
    if name == "mlp":
        mlp = MultilayerPerceptronClassifier(layers=[len(FEATURES), 100, 3], maxIter=200, seed=1)
        return Pipeline(stages=[_assembler(), mlp])
    raise ValueError(f"unknown model {name}")


def _prepared(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("label").cast("double"))


def fit_and_predict(name: str, data: DataFrame) -> DataFrame:
    """Fit ``name`` on the train rows of ``data`` and predict every row; adds ``prediction``."""
    train = data.filter(F.col("split") == "train")
    if name == "knn":
        pred = knn_vote(train, data.filter(F.col("split") == "test"), FEATURES, k=5)
        train_pred = knn_vote(train, train, FEATURES, k=5)
        return data.join(pred.unionByName(train_pred), "order_id", "inner")
    if name in TREES:
        return predict_by_trees(train, data, FEATURES, **TREES[name]).withColumn("label", F.col("label").cast("double"))
    n_train = train.count()
    model = build_estimator(name, train, n_train).fit(_prepared(train))
    out = model.transform(_prepared(data))
    return out.select(*FEATURE_TABLE_COLUMNS, "split", "prediction")


def _model_report(spark, base_dir, region, name) -> DataFrame:
    data = split_table(spark, base_dir, region).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pred = fit_and_predict(name, data)
        report = E.r_squared_by_split(pred, with_rows=True) if name == "linear" else E.accuracy_by_split(pred)
        # Two rows: keep them and release the cached training table.
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        data.unpersist()


def fit_boosted_multiclass(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Boosted trees (depth 5, 100 rounds, rate 0.1): train and test accuracy."""
    return _model_report(spark, base_dir, region, "boosted_multiclass")


def fit_gradient_boosting(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Boosted trees (depth 3, 100 rounds, rate 0.1), the saved model family: train and test accuracy."""
    return _model_report(spark, base_dir, region, "gradient_boosting")


def fit_logistic(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Multinomial logistic regression: train and test accuracy."""
    return _model_report(spark, base_dir, region, "logistic")


def fit_linear(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Least squares on the class id: R² per split."""
    return _model_report(spark, base_dir, region, "linear")


def fit_decision_tree(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """One Gini tree, grown to pure leaves: train and test accuracy."""
    return _model_report(spark, base_dir, region, "decision_tree")


def fit_linear_svm(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """One-vs-rest linear SVMs: train and test accuracy."""
    return _model_report(spark, base_dir, region, "linear_svm")


def fit_rbf_svm(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """RBF-kernel SVM through random Fourier features: train and test accuracy."""
    return _model_report(spark, base_dir, region, "rbf_svm")


def fit_mlp(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """One-hidden-layer network of 100 units: train and test accuracy."""
    return _model_report(spark, base_dir, region, "mlp")


def fit_random_forest(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Random forest of 100 such trees: train and test accuracy."""
    return _model_report(spark, base_dir, region, "random_forest")


def fit_knn(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, k: int = 5) -> DataFrame:
    """Class of each test account by majority vote of its k nearest train accounts."""
    data = checkpointed(split_table(spark, base_dir, region))
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    pred = knn_vote(train, test, FEATURES, k=k)
    return test.select("order_id", "label").join(pred, "order_id", "left").select(
        "order_id", F.col("prediction").cast("int"), F.col("label").cast("int")
    )


def compare_models(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, models=MODEL_NAMES) -> DataFrame:
    """All nine model families fitted on the same train rows; score on test and train, no winner."""
    data = split_table(spark, base_dir, region).persist(StorageLevel.MEMORY_AND_DISK)
    data.count()

    def score(name: str) -> list[tuple]:
        pred = fit_and_predict(name, data)
        if name == "linear":
            rows = E.r_squared_by_split(pred).collect()
            return [(name, r["split"], "r_squared", r["r_squared"]) for r in rows]
        rows = E.accuracy_by_split(pred).collect()
        return [(name, r["split"], "accuracy", r["accuracy"]) for r in rows]

    # Fits are independent Spark jobs; running them side by side keeps the executors busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(score, models))
    data.unpersist()
    rows = [r for part in results for r in part]
    return spark.createDataFrame(rows, "model string, split string, metric string, score double")


# ---------------------------------------------------------------------------
# The saved model


def save_ltv_model(model: PipelineModel, fits: dict, path: str) -> None:
    """Persist the fitted pipeline and the recency, frequency and revenue centres next to it."""
    model.write().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    rows = [(m, fit.centres, fit.counts) for (m,), fit in fits.items()]
    spark.createDataFrame(rows, "metric string, centres array<double>, counts array<bigint>").write.parquet(
        f"{path}/centres"
    )


def load_ltv_model(spark: SparkSession, path: str):
    """``(pipeline, {metric: Fit})`` as saved by :func:`save_ltv_model`."""
    from valuecraft.operators.kmeans1d import Fit

    model = PipelineModel.load(f"{path}/model")
    fits = {}
    for r in spark.read.parquet(f"{path}/centres").collect():
        fits[r["metric"]] = Fit((r["metric"],), len(r["centres"]), list(r["centres"]), list(r["counts"]))
    return model, fits


def _model_name(spark: SparkSession, base_dir: str, region: str) -> str:
    """Name to publish the model under; order lines that changed since give another one."""
    return source_name("ltv-model", base_dir, region, state_of(spark, table_path(base_dir, "order_lines")))


def train_ltv_model(
    spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, output_root: str | None = None
) -> tuple[DataFrame, str]:
    """Fit the boosted-tree class model on the train split and save it with the RFM centres and its accuracy.

    The saved model is published last, so :func:`saved_model_path` finds it
    from any process. Returns ``(accuracy per split, saved path)``.
    """
    name = _model_name(spark, base_dir, region)
    table, model_parts = labelled_model_inputs(spark, base_dir, region)
    data = features_from_labels(table).withColumn("split", split_of()).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.filter(F.col("split") == "train")
    model = gbt_pipeline().fit(_prepared(train))
    path = scratch_dir(spark, "ltv_model", root=output_root, create=False)
    save_ltv_model(model, model_parts["rfm"], path)
    report = E.accuracy_by_split(model.transform(_prepared(data)))
    report.coalesce(1).write.parquet(f"{path}/accuracy")
    data.unpersist()
    publish(spark, name, path, output_root)
    return spark.read.schema(report.schema).parquet(f"{path}/accuracy"), path


def train_ltv_model_report(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Train and save the class model; returns train and test accuracy."""
    report, _ = train_ltv_model(spark, base_dir, region)
    return report


def saved_model_path(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, root: str | None = None) -> str:
    """Location of the model last saved for this region and the order lines as they are now; trains one if there is none."""
    return published(spark, _model_name(spark, base_dir, region), root) or train_ltv_model(spark, base_dir, region, root)[1]


def predict_classes(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Predicted class of every labelled account with the saved model, with its split and label."""
    model, _ = load_ltv_model(spark, saved_model_path(spark, base_dir, region))
    data = feature_table(spark, base_dir, region).withColumn("split", split_of())
    return model.transform(_prepared(data)).select(
        "order_id", "split", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def saved_model_roundtrip(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Predictions on the test split before saving and after reloading the boosted-tree model."""
    data = split_table(spark, base_dir, region).persist(StorageLevel.MEMORY_AND_DISK)
    model = gbt_pipeline().fit(_prepared(data.filter(F.col("split") == "train")))
    test = _prepared(data.filter(F.col("split") == "test"))
    before = write_and_read(
        model.transform(test).select("order_id", F.col("prediction").cast("int").alias("prediction_before")),
        "predictions_before_save",
    )
    data.unpersist()
    path = scratch_dir(spark, "roundtrip_model", create=False)
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    fresh_test = _prepared(split_table(spark, base_dir, region).filter(F.col("split") == "test"))
    after = reloaded.transform(fresh_test).select("order_id", F.col("prediction").cast("int").alias("prediction_after"))
    return before.join(after, "order_id", "inner")


def cross_validate(spark: SparkSession, base_dir: str, region: str = DEFAULT_REGION, folds: int = FOLDS) -> DataFrame:
    """Accuracy of the boosted-tree family on each hash-assigned fold, fitted on the other folds."""
    data = feature_table(spark, base_dir, region).withColumn("fold", fold_of(folds=folds))
    data = _prepared(data).persist(StorageLevel.MEMORY_AND_DISK)

    def run(f: int):
        model = gbt_pipeline().fit(data.filter(F.col("fold") != f))
        r = (
            model.transform(data.filter(F.col("fold") == f))
            .agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"))
            .collect()[0]
        )
        return (f, int(r["n"]), r["acc"])

    with ThreadPoolExecutor(max_workers=folds) as pool:
        rows = list(pool.map(run, range(folds)))
    data.unpersist()
    return spark.createDataFrame(rows, "fold int, n_rows bigint, accuracy double")

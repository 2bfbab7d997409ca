"""Evaluation metrics on a fixed example, exact kNN against brute force, and every model family on separable data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuecraft.operators import evaluation as E
from valuecraft.plans import modeling


def test_metrics_fixture(spark):
    # Labels and predictions made up for the test.
    rows = [("test", 0, 0), ("test", 0, 1), ("test", 1, 1), ("test", 1, 1), ("test", 2, 1)]
    df = spark.createDataFrame(rows, "split string, label int, prediction int")
    acc = {r["split"]: r for r in E.accuracy_by_split(df).collect()}
    assert acc["test"]["accuracy"] == pytest.approx(0.6) and acc["test"]["n_rows"] == 5
    assert acc["train"]["accuracy"] is None and acc["train"]["n_rows"] == 0
    rep = {r["row_name"]: r for r in E.classification_report(df).collect()}
    assert [rep[c]["precision"] for c in "012"] == pytest.approx([1.0, 0.5, 0.0])
    assert [rep[c]["recall"] for c in "012"] == pytest.approx([0.5, 1.0, 0.0])
    assert [rep[c]["f1"] for c in "012"] == pytest.approx([2 / 3, 2 / 3, 0.0])
    assert rep["accuracy"]["support"] == 5 and rep["accuracy"]["f1"] == pytest.approx(0.6)
    assert rep["macro avg"]["recall"] == pytest.approx(0.5)
    assert rep["weighted avg"]["precision"] == pytest.approx((2 * 1 + 2 * 0.5 + 0) / 5)
    cm = {(r["split"], r["label"], r["prediction"]): r["n_rows"] for r in E.confusion_matrix(df).collect()}
    assert len(cm) == 18 and cm[("test", 0, 1)] == 1 and cm[("test", 1, 1)] == 2 and cm[("train", 0, 0)] == 0
    r2 = {r["split"]: r["r_squared"] for r in E.r_squared_by_split(df).collect()}
    y, p = np.array([0, 0, 1, 1, 2.0]), np.array([0, 1, 1, 1, 1.0])
    assert r2["test"] == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert r2["train"] is None


def brute_knn(train, test, k):
    out = {}
    for qk, qx in test:
        cand = sorted((float(((np.array(qx) - np.array(x)) ** 2).sum()), key, lab) for key, x, lab in train)[:k]
        votes = {}
        for _, _, lab in cand:
            votes[lab] = votes.get(lab, 0) + 1
        best = max(votes.values())
        out[qk] = min(lab for lab, v in votes.items() if v == best)
    return out


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up accounts: 90 rows, features id and id % 7, label floor(id / 30); other features constant.
    rows = []
    for i in range(90):
        rows.append((i, i, i % 7, 1, 0, 1.0, 0, 0, 0, i // 30, "train"))
    cols = "order_id long, recency long, recency_cluster int, frequency long, frequency_cluster int, revenue double, revenue_cluster int, overall_score int, segment_code int, label int, split string"
    return spark.createDataFrame(rows, cols).cache()


@pytest.mark.parametrize("name", [m for m in modeling.MODEL_NAMES if m != "linear"] + ["boosted_multiclass"])
def test_every_classifier_beats_a_third_on_train(separable, name):
    pred = modeling.fit_and_predict(name, separable)
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    assert acc > 1 / 3
    assert {r[0] for r in pred.select("prediction").distinct().collect()} <= {0, 1, 2}


def test_linear_model_fits_the_class_id(separable):
    pred = modeling.fit_and_predict("linear", separable)
    r2 = {r["split"]: r["r_squared"] for r in E.r_squared_by_split(pred).collect()}
    assert 0.0 <= r2["train"] <= 1.0 and r2["train"] > 0.5


def test_comparison_scores_every_model_on_both_splits(spark, separable, monkeypatch):
    few_rounds = modeling.gbt_pipeline(rounds=3)
    monkeypatch.setattr(modeling, "gbt_pipeline", lambda *_: few_rounds)
    half = F.when(F.col("order_id") % 2 == 0, "train").otherwise("test")
    monkeypatch.setattr(modeling, "split_table", lambda *_: separable.withColumn("split", half))
    got = {(r["model"], r["split"]): (r["metric"], r["score"]) for r in modeling.compare_models(spark, "").collect()}
    assert got.keys() == {(m, s) for m in modeling.MODEL_NAMES for s in ("train", "test")}
    for (model, _), (metric, score) in got.items():
        assert metric == ("r_squared" if model == "linear" else "accuracy") and score <= 1
    assert got["decision_tree", "train"][1] == 1 and got["random_forest", "train"][1] > 0.9

"""Softmax boosting: the loss falls with the rounds, and a saved model predicts the same."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from valuecraft.operators import boosting
from valuecraft.operators.boosting import SoftmaxTrees


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up points in three overlapping bands.
    rng = np.random.default_rng(3)
    points = rng.uniform(0, 3, (300, 2))
    labels = np.clip(np.floor(points[:, 0] + rng.normal(0, 0.2, 300)), 0, 2)
    return spark.createDataFrame([(float(x), float(y), float(c)) for (x, y), c in zip(points, labels)], "x double, y double, label double").cache()


def log_loss(predicted) -> float:
    found = predicted.select("score_0", "score_1", "score_2", "label").toPandas().to_numpy()
    scores = found[:, :3] - found[:, :3].max(1, keepdims=True)
    p = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
    return float(-np.log(p[np.arange(len(p)), found[:, 3].astype(int)]).mean())


def test_loss_falls_and_a_saved_model_predicts_the_same(spark, rows, tmp_path):
    short, long = (SoftmaxTrees(["x", "y"], rounds=n).fit(rows) for n in (1, 12))
    assert log_loss(long.transform(rows)) < log_loss(short.transform(rows)) < np.log(3)

    before = long.transform(rows).select("x", "y", "label", "prediction").toPandas()
    assert (before["prediction"] == before["label"]).mean() > 0.8
    long.write().save(str(tmp_path / "model"))
    after = PipelineModel.load(str(tmp_path / "model")).transform(rows).select("x", "y", "label", "prediction").toPandas()
    assert before.equals(after)


def test_first_round_steps_towards_the_class_shares(spark):
    # Made-up rows that no split can tell apart: 6, 3 and 1 of the classes.
    same = spark.createDataFrame([(1.0, float(c)) for c in [0] * 6 + [1] * 3 + [2]], "x double, label double")
    row = SoftmaxTrees(["x"], rounds=1, step=0.3).fit(same).transform(same).first()
    expected = [0.3 * 2 / 3 * (share - 1 / 3) / (2 / 9) for share in (0.6, 0.3, 0.1)]
    assert [row["score_0"], row["score_1"], row["score_2"]] == pytest.approx(expected)
    assert row["prediction"] == 0


def plain_scores(x: np.ndarray, y: np.ndarray, rounds: int, depth: int) -> np.ndarray:
    """The same model, grown node by node over all rows and all cuts."""
    scores = np.zeros((len(x), 3))

    def quality(g, h):
        return g.sum() ** 2 / (h.sum() + 1e-9)

    def steps(g, h, rows, left):
        cuts = [(quality(g[r], h[r]) + quality(g[s], h[s]) - quality(g[rows], h[rows]), -f, -v, r, s)
                for f in range(x.shape[1]) for v in np.unique(x[:, f])[:-1]
                for r, s in [(rows & (x[:, f] <= v), rows & (x[:, f] > v))]] if left else []
        best = max(cuts, key=lambda c: (round(c[0], 9), c[1], c[2]), default=None)
        if best is None or best[0] <= 1e-9:
            return np.where(rows, np.clip(g[rows].sum() / (h[rows].sum() + 1e-9), -4, 4), 0)
        return steps(g, h, best[3], left - 1) + steps(g, h, best[4], left - 1)

    for _ in range(rounds):
        p = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
        every = np.ones(len(x), bool)
        scores = scores + np.column_stack([0.1 * 2 / 3 * steps((y == c) - p[:, c], p[:, c] * (1 - p[:, c]), every, depth) for c in range(3)])
    return scores


@pytest.mark.parametrize("few_tasks", [0, 16])
def test_trees_equal_a_plain_version(spark, monkeypatch, few_tasks):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "FEW_TASKS", few_tasks)
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.integers(0, 9, 400), rng.integers(0, 5, 400) / 7, np.full(400, 2.0)])  # made-up points, many of them alike
    y = np.clip((x[:, 0] + 7 * x[:, 1] + rng.normal(0, 2, 400)) // 5, 0, 2)
    rows = spark.createDataFrame([(*map(float, r), float(c)) for r, c in zip(x, y)], "a double, b double, c double, label double").repartition(3)
    got = SoftmaxTrees(["a", "b", "c"], max_depth=3, rounds=5).fit(rows).transform(rows).toPandas()
    want = {tuple(r): s for r, s in zip(x.tolist(), plain_scores(x, y, 5, 3))}
    for r in got.itertuples():
        assert [r.score_0, r.score_1, r.score_2] == pytest.approx(list(want[r.a, r.b, r.c]), abs=1e-7)


def test_cells_of_a_partition_are_kept_as_few_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "CELLS_PER_BLOCK", 40)
    cells = spark.createDataFrame([(bytes([i, 7]), float(i), 1.0) for i in range(100)], "cell binary, n_0 double, n_1 double").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        blocks = cells.mapInArrow(boosting.in_blocks, boosting.BLOCKS).toArrow()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    x, counts, scores = map(np.concatenate, zip(*boosting._blocks(blocks.to_batches(), 2, 2)))
    assert blocks.num_rows == 3 and not scores.any()
    assert sorted(x[:, 0]) == list(range(100)) and (counts == np.column_stack([x[:, 0], np.ones(100)])).all()

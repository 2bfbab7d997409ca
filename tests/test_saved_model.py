"""A saved model is found again by what it was trained on, not by the process that trained it."""

from __future__ import annotations

import os

from valuecraft.plans import modeling

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_changed_order_lines_need_a_new_model(spark, monkeypatch, tmp_path):
    trained = []

    def train(spark, base_dir, region, root):
        trained.append(f"model {len(trained)}")
        modeling.publish(spark, modeling._model_name(spark, base_dir, region), trained[-1], root)
        return None, trained[-1]

    monkeypatch.setattr(modeling, "train_ltv_model", train)
    lines = spark.range(3)
    lines.write.parquet(str(tmp_path / "order_lines.parquet"))
    found = [modeling.saved_model_path(spark, str(tmp_path), root=str(tmp_path / "out")) for _ in range(2)]
    lines.write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
    found += [modeling.saved_model_path(spark, str(tmp_path), root=str(tmp_path / "out")) for _ in range(2)]
    assert found == ["model 0", "model 0", "model 1", "model 1"]

"""Reports over the labelled accounts against pandas computations on the same labelled table."""

from __future__ import annotations

import numpy as np
import pytest

from valuecraft.plans import labels, segments

NUMERIC = list(labels.NUMERIC_LABEL_COLUMNS)


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    table = labels.ltv_labels(spark, sf001)
    pdf = table.toPandas()
    for c in ("revenue",):
        pdf[c] = pdf[c].astype(float)
    pdf["segment_code"] = pdf["segment"].map({"Low-Value": 0, "Mid-Value": 1, "High-Value": 2})
    return pdf


def test_correlation_matrix_is_pairwise_complete_pearson(spark, sf001, labelled):
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in labels.correlation_matrix(spark, sf001).collect()}
    assert len(got) == 100
    want = labelled[NUMERIC].astype(float).corr(method="pearson", min_periods=2)
    for a in NUMERIC:
        for b in NUMERIC:
            w = want.loc[a, b]
            if np.isnan(w):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(w, abs=1e-9)
            assert got[(a, b)] == got[(b, a)]


def test_label_correlations_order(spark, sf001):
    rows = labels.label_correlations(spark, sf001).orderBy("position").collect()
    assert rows[0]["column_name"] == "ltv_cluster" and rows[0]["corr"] == pytest.approx(1.0)
    values = [r["corr"] for r in rows if r["corr"] is not None]
    assert values == sorted(values, reverse=True)
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_cluster_profile_matches_pandas(spark, sf001, labelled):
    got = {(r["metric"], r["cluster"]): r for r in labels.cluster_profile(spark, sf001).collect()}
    pairs = [("recency", "recency_cluster"), ("frequency", "frequency_cluster"), ("revenue", "revenue_cluster"), ("ltv", "ltv_cluster")]
    n = 0
    for metric, cluster in pairs:
        part = labelled.dropna(subset=[cluster])
        for c, grp in part.groupby(cluster):
            vals = grp[metric].dropna().astype(float)
            r = got[(metric, int(c))]
            n += 1
            assert r["n"] == len(vals)
            assert r["mean"] == pytest.approx(vals.mean(), rel=1e-9)
            assert (r["std"] is None) if len(vals) < 2 else r["std"] == pytest.approx(vals.std(ddof=1), rel=1e-7)
            assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), rel=1e-9)
            assert (r["min"], r["max"]) == (vals.min(), vals.max())
    assert n == len(got)


def test_segment_reports_match_pandas(spark, sf001, labelled):
    seg = labelled
    summary = {r["segment"]: r for r in labels.segment_summary(spark, sf001).collect()}
    for name, grp in seg.groupby("segment", dropna=False):
        key = None if (isinstance(name, float) and np.isnan(name)) else name
        r = summary[key]
        assert r["n_accounts"] == len(grp)
        assert r["share"] == pytest.approx(len(grp) / len(seg))
        assert r["mean_revenue"] == pytest.approx(grp["revenue"].mean(), rel=1e-9)
    by_score = {r["overall_score"]: r for r in labels.score_profile(spark, sf001).collect()}
    for score, grp in seg.dropna(subset=["overall_score"]).groupby("overall_score"):
        assert by_score[int(score)]["n_accounts"] == len(grp)
        assert by_score[int(score)]["mean_recency"] == pytest.approx(grp["recency"].mean(), rel=1e-9)
    ltv = {r["segment"]: r for r in labels.ltv_by_segment(spark, sf001).collect()}
    for name, grp in seg.groupby("segment", dropna=False):
        key = None if (isinstance(name, float) and np.isnan(name)) else name
        assert ltv[key]["mean_ltv"] == pytest.approx(grp["ltv"].mean(), rel=1e-9)
        assert [ltv[key][f"n_class{c}"] for c in range(3)] == [int((grp["ltv_cluster"] == c).sum()) for c in range(3)]


def test_scatter_one_hot_and_transitions(spark, sf001, labelled):
    pts = labels.segment_scatter(spark, sf001).toPandas()
    below = labelled[labelled["ltv"] < 3446]
    assert pts["n_accounts"].sum() == len(below)
    hot = labels.one_hot_segments(spark, sf001).toPandas()
    assert (hot[["is_low", "is_mid", "is_high"]].sum(axis=1) == hot["segment"].notna().astype(int)).all()
    trans = labels.segment_transitions(spark, sf001).toPandas()
    assert trans["n_accounts"].sum() == segments.rfm_segments(spark, sf001).count()


def test_ltv_classes_are_monotone(labelled):
    pairs = labelled.sort_values("ltv")[["ltv", "ltv_cluster"]].to_numpy()
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    assert labelled["ltv"].notna().all()


def test_segment_transitions_match_two_separate_segment_runs(spark, sf001):
    from pyspark.sql import functions as F

    from valuecraft.plans.segments import materialized_segments, region_lines

    lines = region_lines(spark, sf001)
    before, _ = materialized_segments(lines.filter(F.col("ts") < F.lit("2018-06-01 00:00:00").cast("timestamp_ntz")), "before")
    after, _ = materialized_segments(lines, "after")
    pairs = after.select("order_id", F.col("segment").alias("segment_after")).join(
        before.select("order_id", F.col("segment").alias("segment_before")), "order_id", "left"
    )
    want = pairs.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("n_accounts"))

    def rows(df):
        return sorted((str(r["segment_before"]), str(r["segment_after"]), r["n_accounts"]) for r in df.collect())

    assert rows(labels.segment_transitions(spark, sf001)) == rows(want)


def test_kmeans_assign_agrees_with_the_reference_region_segments(spark, sf001):
    placed = {(r["region"], r["order_id"]): r for r in segments.kmeans_assign(spark, sf001).collect()}
    cols = ("recency_cluster", "frequency_cluster", "revenue_cluster")
    for r in segments.rfm_segments(spark, sf001).collect():
        assert tuple(placed[("Varnholm", r["order_id"])][c] for c in cols) == tuple(r[c] for c in cols)

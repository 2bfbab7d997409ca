"""Cluster, segment, label and baseline-metric jobs against recursive reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.helpers import compare_with_sql, duck
from valuecraft.plans import labels, modeling, segments
from valuecraft.plans.segments_sql import SEGMENTS_SQL

JOBS = {
    "rfm_segments": segments.rfm_segments,
    "kmeans_fit": segments.kmeans_fit,
    "recency_clusters": segments.recency_clusters,
    "frequency_clusters": segments.frequency_clusters,
    "revenue_clusters": segments.revenue_clusters,
    "score_profile": labels.score_profile,
    "segment_summary": labels.segment_summary,
    "one_hot_segments": labels.one_hot_segments,
    "ltv_labels": labels.ltv_labels,
    "ltv_clusters": labels.ltv_clusters,
    "feature_window_labels": labels.feature_window_labels,
    "ltv_by_segment": labels.ltv_by_segment,
    "segment_scatter": labels.segment_scatter,
    "feature_table": modeling.feature_table,
    "accuracy": modeling.accuracy,
    "confusion_matrix": modeling.confusion_matrix,
    "r_squared": modeling.r_squared,
    "cluster_profile": labels.cluster_profile,
    "correlation_matrix": labels.correlation_matrix,
    "label_correlations": labels.label_correlations,
}
ORDERED = {"label_correlations"}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def base_dir(request):
    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, base_dir, name):
    compare_with_sql(
        JOBS[name](spark, base_dir), duck(base_dir), SEGMENTS_SQL[name], rel=1e-9, abs_tol=1e-6, ordered=name in ORDERED
    )

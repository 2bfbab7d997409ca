"""The line-table jobs against their reference SQL, at two scales and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from tests.helpers import compare_with_sql, duck
from valuecraft.plans import lines, segments
from valuecraft.plans.lines_sql import LINES_SQL

JOBS = {
    "ingest_order_lines": lines.ingest_order_lines,
    "region_slice": lines.region_slice,
    "window_slice": lines.window_slice,
    "null_counts": lines.null_counts,
    "describe_numeric": lines.describe_numeric,
    "describe_created": lines.describe_created,
    "count_keys": lines.count_keys,
    "key_list": lines.key_list,
    "latest_month": lines.latest_month,
    "lines_per_region": lines.lines_per_region,
    "top_regions": lines.top_regions,
    "latest_lines": lines.latest_lines,
    "duplicate_lines": lines.duplicate_lines,
    "late_lines": lines.late_lines,
    "monthly_revenue": lines.monthly_revenue,
    "account_first_seen": lines.account_first_seen,
    "cohort_retention": lines.cohort_retention,
    "window_revenue": lines.window_revenue_table,
    "lifetime_summary": lines.lifetime_summary_table,
    "last_purchase": segments.last_purchase_table,
    "rfm_table": segments.rfm_table,
    "profile_order_lines": lines.profile_order_lines,
    "quarantine_lines": lines.quarantined_lines,
}
ORDERED = {"lines_per_region", "top_regions", "latest_lines"}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def base_dir(request):
    from tests.conftest import data_root

    root = data_root()
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), "testdata", request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, base_dir, name):
    con = duck(base_dir)
    compare_with_sql(JOBS[name](spark, base_dir), con, LINES_SQL[name], rel=1e-9, ordered=name in ORDERED)

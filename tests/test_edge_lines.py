"""Hand-built order lines covering the edge cases: window bounds, sub-day recency,
returns, nulls, negative prices, a trailing-space region and a null account."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from valuecraft.plans import labels, lines, segments
from valuecraft.sources.tables import ORDER_LINES_SCHEMA

REGION = "Eschenfurt"
LOADED = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)

# Order lines made up for the test: (order_id, created, region, product_id, quantity, unit_price_net)
EDGE_ROWS = [
    (1, "2018-03-01 00:00:00", "Eschenfurt", 10, 2, "50"),
    (1, "2018-03-01 18:00:00", "Eschenfurt", 11, 1, "20"),
    (1, "2018-05-31 23:59:59", "Eschenfurt", 10, 1, "50"),
    (1, "2018-06-01 00:00:00", "Eschenfurt", 12, 3, "10"),
    (2, "2018-02-28 12:00:00", "Eschenfurt", 10, 1, "40"),
    (3, "2018-11-30 23:00:00", "Eschenfurt", 13, 4, "25"),
    (4, "2018-12-01 01:00:00", "Eschenfurt", 13, 1, "500"),
    (5, "2018-07-15 10:00:00", "Eschenfurt", 14, 2, "-15"),
    (6, "2018-08-01 09:00:00", "Eschenfurt", None, 1, "99"),
    (6, "2018-08-02 09:00:00", "Eschenfurt", 15, 0, "99"),
    (6, "2018-08-03 09:00:00", "Eschenfurt", 15, -1, "99"),
    (7, "2018-09-10 08:00:00", "Eschenfurt", 16, 1, None),
    (8, "2018-10-05 12:00:00", "Eschenfurt", 17, 10, "100"),
    (9, "2018-12-20 12:00:00", "Mirabrook", 10, 1, "50"),
    (10, "2018-04-01 12:00:00", "Talvik-Ost ", 10, 1, "50"),
    (11, "2018-04-02 12:00:00", "Talvik-Ost", 10, 1, "50"),
    (None, "2018-06-10 12:00:00", "Eschenfurt", 10, 1, "70"),
]

# order_id -> recency, frequency, revenue, (R, F, M ranks), score, segment, ltv, ltv_cluster
EXPECTED = {
    1: (183, 4, Decimal("200"), (1, 1, 1), 3, "Mid-Value", 30.0, 0),
    2: (275, 1, Decimal("40"), (0, 0, 0), 0, "Low-Value", 0.0, 0),
    3: (0, 1, Decimal("100"), (3, 0, 1), 4, "Mid-Value", 100.0, 1),
    4: (0, 1, Decimal("500"), (3, 0, 2), 5, "High-Value", 0.0, 0),
    5: (138, 1, Decimal("-30"), (1, 0, 0), 1, "Low-Value", -30.0, 0),
    7: (81, 1, Decimal("0"), (2, 0, 0), 2, "Low-Value", 0.0, 0),
    8: (56, 1, Decimal("1000"), (2, 0, 3), 5, "High-Value", 250.0, 2),
}


@pytest.fixture(scope="module")
def edge_dir(spark):
    rows = []
    for i, (key, created, region, product, qty, price) in enumerate(EDGE_ROWS):
        rows.append(
            (1000 + i, key, created, region, product, None, qty, Decimal(price) if price else None, 1, LOADED)
        )
    folder = tempfile.mkdtemp(prefix="edge-lines-")
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "order_lines.parquet"))
    return folder


def test_clean_lines_drop_missing_product_and_non_positive_quantity(spark, edge_dir):
    clean = lines.ingest_order_lines(spark, edge_dir)
    assert clean.count() == 14
    assert clean.filter("region = 'Eschenfurt'").count() == 11
    assert lines.count_keys(spark, edge_dir).collect()[0]["n_keys"] == 10
    assert lines.latest_month(spark, edge_dir).collect()[0]["latest_year_month"] == 201812


def test_trailing_space_region_is_its_own_region(spark, edge_dir):
    assert lines.region_slice(spark, edge_dir, "Talvik-Ost ").select("order_id").collect()[0][0] == 10
    assert lines.region_slice(spark, edge_dir, "Talvik-Ost").select("order_id").collect()[0][0] == 11


def test_labels_match_hand_computed_values(spark, edge_dir):
    out = {r["order_id"]: r for r in labels.ltv_labels(spark, edge_dir, REGION).collect()}
    assert set(out) == set(EXPECTED)
    for key, (rec, freq, rev, ranks, score, seg, ltv, cls) in EXPECTED.items():
        r = out[key]
        assert (r["recency"], r["frequency"], r["revenue"]) == (rec, freq, rev), key
        assert (r["recency_cluster"], r["frequency_cluster"], r["revenue_cluster"]) == ranks, key
        assert (r["overall_score"], r["segment"]) == (score, seg), key
        assert r["ltv"] == pytest.approx(ltv) and r["ltv_cluster"] == cls, key


def test_cap_is_upper_fence_of_active_accounts(spark, edge_dir):
    rows = labels.winsorize_ltv(spark, edge_dir, REGION).collect()
    assert {r["cap"] for r in rows} == {250.0}
    capped = {r["order_id"]: r["capped"] for r in rows}
    assert capped == {1: 30.0, 3: 100.0, 5: -30.0, 7: 0.0, 8: 250.0}


def test_feature_window_keeps_only_accounts_active_in_it(spark, edge_dir):
    rows = labels.feature_window_labels(spark, edge_dir, REGION).collect()
    assert [(r["order_id"], r["frequency"], r["revenue"]) for r in rows] == [(1, 3, Decimal("170.0000"))]


def test_lifetime_summary(spark, edge_dir):
    out = {r["order_id"]: r for r in lines.lifetime_summary_table(spark, edge_dir).collect()}
    one = out[1]
    assert (one["frequency"], one["recency"], one["t"]) == (2, 92, 275)
    assert one["monetary_value"] == pytest.approx(40.0)
    assert {k: out[k]["t"] for k in (2, 3, 4, 5, 7, 8)} == {2: 276, 3: 1, 4: 0, 5: 139, 7: 82, 8: 57}
    assert all(out[k]["monetary_value"] == 0.0 for k in (2, 3, 4, 5, 7, 8))


def test_rfm_all_regions_gives_each_region_its_own_anchor(spark, edge_dir):
    rows = segments.rfm_all_regions(spark, edge_dir).collect()
    by = {(r["region"], r["order_id"]): r for r in rows}
    assert by[("Mirabrook", 9)]["recency"] == 0
    assert by[("Talvik-Ost ", 10)]["recency"] == 0
    assert by[("Eschenfurt", 1)]["recency"] == 183


def test_region_spellings_group_variants(spark, tmp_path):
    # Region spellings made up for the test: trailing space, lower case, decomposed accent.
    composed, decomposed = "Saint-\u00c9lvarre", "Saint-E\u0301lvarre"
    names = ["Talvik-Ost", "Talvik-Ost", "Talvik-Ost ", "talvik-ost", composed, composed, decomposed, "Norrby", "norrby"]  # the last two tie
    rows = [(i, 1, "2018-01-01", r, 1, None, 1, Decimal("1"), 1, LOADED) for i, r in enumerate(names)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(os.path.join(folder, "order_lines.parquet"))
    out = {r["region"]: r for r in lines.region_spellings(spark, folder).collect()}
    assert {out[n]["region_group"] for n in ("Talvik-Ost", "Talvik-Ost ", "talvik-ost")} == {"Talvik-Ost"}
    assert out["Talvik-Ost"]["group_lines"] == 4 and out["Talvik-Ost"]["group_spellings"] == 3
    assert out[decomposed]["region_group"] == composed and out[composed]["group_lines"] == 3
    assert out["Norrby"]["group_spellings"] == 2 and out["norrby"]["region_group"] == "Norrby"

"""Reference SQL (DuckDB dialect) for the clustering, segment and label jobs.

The one-dimensional k-means is written out with recursive CTEs: the
farthest-first seeds grow one value per step, and Lloyd rounds carry each
start's centre list until nothing moves or 300 rounds pass. Exact decimal
sums give the new centres, as in the Spark jobs. Statements are built from
one template so RFM (k = 4) and lifetime value (k = 3) share it.
"""

from valuecraft.plans.lines_sql import CLEAN_LINES_CTE

RECURSIVE_CLEAN_CTE = CLEAN_LINES_CTE.replace("WITH src AS", "WITH RECURSIVE src AS", 1)


def _mids(centres: str) -> str:
    return f"list_transform(range(len({centres}) - 1), lambda i: ({centres}[i + 1] + {centres}[i + 2]) / 2)"


def _index(centres: str, x: str) -> str:
    """Number of midpoints strictly below ``x``."""
    return f"len(list_filter({_mids(centres)}, lambda mm: mm < {x}))"


def kmeans_ctes(p: str, vals: str, k: int, max_iter: int = 300) -> str:
    """CTEs fitting k-means per metric ``m`` of ``vals(m, v DECIMAL)``; ends with ``{p}model`` and ``{p}stats``.

    ``{p}model(m, centres, mids, rank_by_idx, n_ranked)`` ranks the non-empty
    clusters ascending; ``{p}stats(m, idx, asc_rank, centre, n_values, sse)``
    describes them.
    """
    return f"""
, {p}dist AS (SELECT m, v, CAST(v AS DOUBLE) AS x, count(*) AS w FROM {vals} GROUP BY m, v)
, {p}dn AS (SELECT m, count(*) AS nd, least({k}, count(*)) AS kk, list(x ORDER BY x) AS xs FROM {p}dist GROUP BY m)
, {p}qseed AS (
    SELECT m, list(s ORDER BY j) AS seeds FROM (
      SELECT m, j, CASE WHEN frac = 0 THEN lo ELSE lo + frac * (hi - lo) END AS s FROM (
        SELECT m, j, xs[CAST(floor(pos) AS BIGINT) + 1] AS lo, xs[CAST(ceil(pos) AS BIGINT) + 1] AS hi,
               pos - floor(pos) AS frac
        FROM (SELECT m, xs, j, (2 * j + 1) / (2.0 * kk) * (nd - 1) AS pos FROM {p}dn, range(kk) r(j))))
    GROUP BY m)
, {p}ff(m, seeds, n) AS (
    SELECT m, [xs[1]], 1 FROM {p}dn
    UNION ALL
    SELECT f.m, list_append(f.seeds, pick.x), f.n + 1
    FROM {p}ff f JOIN {p}dn USING (m),
    LATERAL (
      SELECT d.x FROM {p}dist d WHERE d.m = f.m
      ORDER BY list_min(list_transform(f.seeds, lambda s: abs(d.x - s))) DESC, d.x ASC LIMIT 1) pick
    WHERE f.n < {p}dn.kk)
, {p}ffseed AS (SELECT m, list_sort(seeds) AS seeds FROM {p}ff JOIN {p}dn USING (m) WHERE len(seeds) = kk)
, {p}starts AS (
    SELECT m, 'quantile' AS start, seeds FROM {p}qseed
    UNION ALL
    SELECT f.m, 'farthest', f.seeds FROM {p}ffseed f JOIN {p}qseed q USING (m) WHERE f.seeds <> q.seeds)
, {p}lloyd(m, start, it, centres, moved) AS (
    SELECT m, start, 0, seeds, true FROM {p}starts
    UNION ALL
    SELECT m, start, it + 1, new_c, new_c <> centres FROM (
      SELECT l.m, l.start, l.it, l.centres,
             list_transform(range(len(l.centres)), lambda j: coalesce(
                 list_extract(list_filter(agg.cl, lambda c: c.idx = j), 1).c, l.centres[j + 1])) AS new_c
      FROM {p}lloyd l,
      LATERAL (
        SELECT list({{'idx': idx, 'c': CAST(sv AS DOUBLE) / n}}) AS cl FROM (
          SELECT {_index('l.centres', 'd.x')} AS idx, sum(d.v * d.w) AS sv, sum(d.w) AS n
          FROM {p}dist d WHERE d.m = l.m GROUP BY idx)) agg
      WHERE l.moved AND l.it < {max_iter}))
, {p}final AS (SELECT m, start, arg_max(centres, it) AS centres FROM {p}lloyd GROUP BY m, start)
, {p}assigned AS (
    SELECT f.m, f.start, f.centres, d.x, d.w, {_index('f.centres', 'd.x')} AS idx
    FROM {p}final f JOIN {p}dist d USING (m))
, {p}scored AS (
    SELECT m, start, any_value(centres) AS centres, sum(w * (x - centres[idx + 1]) * (x - centres[idx + 1])) AS sse
    FROM {p}assigned GROUP BY m, start)
, {p}chosen AS (
    SELECT q.m, CASE WHEN f.sse IS NOT NULL AND q.sse - f.sse > 1e-9 * q.sse THEN f.start ELSE q.start END AS start
    FROM {p}scored q LEFT JOIN {p}scored f ON f.m = q.m AND f.start = 'farthest' WHERE q.start = 'quantile')
, {p}stats AS (
    SELECT a.m, a.idx, CAST(row_number() OVER (PARTITION BY a.m ORDER BY a.idx) - 1 AS INTEGER) AS asc_rank,
           any_value(a.centres)[a.idx + 1] AS centre, sum(a.w) AS n_values,
           sum(a.w * (a.x - a.centres[a.idx + 1]) * (a.x - a.centres[a.idx + 1])) AS sse
    FROM {p}assigned a JOIN {p}chosen c ON c.m = a.m AND c.start = a.start
    GROUP BY a.m, a.idx)
, {p}model AS (
    SELECT s.m, any_value(s.centres) AS centres, {_mids('any_value(s.centres)')} AS mids,
           list(coalesce(st.asc_rank, -1) ORDER BY s.j) AS rank_by_idx,
           (SELECT count(*) FROM {p}stats z WHERE z.m = s.m) AS n_ranked
    FROM (SELECT f.m, f.centres, unnest(range(len(f.centres))) AS j
          FROM {p}final f JOIN {p}chosen c ON c.m = f.m AND c.start = f.start) s
    LEFT JOIN {p}stats st ON st.m = s.m AND st.idx = s.j
    GROUP BY s.m)
"""


def rank_sql(model_alias: str, value: str, descending: bool = False) -> str:
    """Cluster rank of ``value`` under one model row (null value or model gives null)."""
    asc = f"list_extract({model_alias}.rank_by_idx, len(list_filter({model_alias}.mids, lambda mm: mm < CAST({value} AS DOUBLE))) + 1)"
    rank = f"{model_alias}.n_ranked - 1 - {asc}" if descending else asc
    return f"CAST(CASE WHEN {value} IS NULL OR {model_alias}.m IS NULL THEN NULL ELSE {rank} END AS INTEGER)"


def _rfm_ctes(region: str = "Varnholm", window: str = "") -> str:
    return f"""
, acct AS (
    SELECT order_id, max(ts) AS last_ts, count(ts) AS frequency,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS revenue
    FROM clean WHERE region = '{region}' AND order_id IS NOT NULL {window} GROUP BY order_id)
, rfm AS (
    SELECT order_id,
           CAST(floor((epoch_us((SELECT max(last_ts) FROM acct)) - epoch_us(last_ts)) / 86400000000) AS BIGINT) AS recency,
           frequency, revenue
    FROM acct)
, rvals AS (
    SELECT 'recency' AS m, CAST(recency AS DECIMAL(38, 4)) AS v FROM rfm WHERE recency IS NOT NULL
    UNION ALL SELECT 'frequency', CAST(frequency AS DECIMAL(38, 4)) FROM rfm
    UNION ALL SELECT 'revenue', CAST(revenue AS DECIMAL(38, 4)) FROM rfm)
""" + kmeans_ctes("r_", "rvals", 4) + f"""
, seg0 AS (
    SELECT a.order_id, a.recency, {rank_sql('mr', 'a.recency', True)} AS recency_cluster,
           a.frequency, {rank_sql('mf', 'a.frequency')} AS frequency_cluster,
           a.revenue, {rank_sql('mv', 'a.revenue')} AS revenue_cluster
    FROM rfm a
    LEFT JOIN r_model mr ON mr.m = 'recency'
    LEFT JOIN r_model mf ON mf.m = 'frequency'
    LEFT JOIN r_model mv ON mv.m = 'revenue')
, seg AS (
    SELECT *, CAST(recency_cluster + frequency_cluster + revenue_cluster AS INTEGER) AS overall_score,
           CASE WHEN recency_cluster + frequency_cluster + revenue_cluster > 4 THEN 'High-Value'
                WHEN recency_cluster + frequency_cluster + revenue_cluster > 2 THEN 'Mid-Value'
                WHEN recency_cluster + frequency_cluster + revenue_cluster IS NOT NULL THEN 'Low-Value' END AS segment
    FROM seg0)
"""


SEGMENT_SELECT = (
    "order_id, recency, recency_cluster, frequency, frequency_cluster, revenue, revenue_cluster, overall_score, segment"
)

RFM_SEGMENTS_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + f"SELECT {SEGMENT_SELECT} FROM seg"

KMEANS_FIT_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + """
SELECT m AS metric, asc_rank AS cluster_rank, centre, n_values, sse FROM r_stats
"""

RECENCY_CLUSTERS_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + "SELECT order_id, recency, recency_cluster FROM seg"
FREQUENCY_CLUSTERS_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + "SELECT order_id, frequency, frequency_cluster FROM seg"
REVENUE_CLUSTERS_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + "SELECT order_id, revenue, revenue_cluster FROM seg"

SCORE_PROFILE_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + """
SELECT overall_score, count(*) AS n_accounts, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       CAST(avg(revenue) AS DOUBLE) AS mean_revenue
FROM seg WHERE overall_score IS NOT NULL GROUP BY overall_score
"""

SEGMENT_SUMMARY_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + """
SELECT segment, count(*) AS n_accounts, count(*) / (SELECT count(*) FROM seg) AS share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, CAST(avg(revenue) AS DOUBLE) AS mean_revenue
FROM seg GROUP BY segment
"""

ONE_HOT_SEGMENTS_SQL = RECURSIVE_CLEAN_CTE + _rfm_ctes() + """
SELECT order_id, segment,
       CAST(coalesce(segment = 'Low-Value', false) AS INTEGER) AS is_low,
       CAST(coalesce(segment = 'Mid-Value', false) AS INTEGER) AS is_mid,
       CAST(coalesce(segment = 'High-Value', false) AS INTEGER) AS is_high
FROM seg
"""

def _label_ctes(feature_window: str = "") -> str:
    """Labelled accounts: segments (over the feature window when given) plus capped LTV and its class."""
    return _rfm_ctes(window=feature_window) + """
, wrev AS (
    SELECT order_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS x
    FROM clean
    WHERE region = 'Varnholm' AND order_id IS NOT NULL
      AND ts >= TIMESTAMP '2018-06-01' AND ts < TIMESTAMP '2018-12-01'
      AND order_id IN (SELECT order_id FROM seg)
    GROUP BY order_id)
, cap AS (SELECT quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS c FROM wrev)
, lab0 AS (
    SELECT s.*, coalesce(CASE WHEN w.x > (SELECT c FROM cap) THEN (SELECT c FROM cap) ELSE w.x END, 0.0) AS ltv
    FROM seg s LEFT JOIN wrev w USING (order_id))
, lvals AS (SELECT 'ltv' AS m, CAST(ltv AS DECIMAL(38, 10)) AS v FROM lab0)
""" + kmeans_ctes("l_", "lvals", 3) + f"""
, lab AS (
    SELECT a.*, {rank_sql('ml', 'a.ltv')} AS ltv_cluster FROM lab0 a LEFT JOIN l_model ml ON ml.m = 'ltv')
"""


_LABEL_CTES = _label_ctes()

LTV_LABELS_SQL = RECURSIVE_CLEAN_CTE + _LABEL_CTES + f"SELECT {SEGMENT_SELECT}, ltv, ltv_cluster FROM lab"

FEATURE_WINDOW_LABELS_SQL = (
    RECURSIVE_CLEAN_CTE
    + _label_ctes("AND ts >= TIMESTAMP '2018-03-01' AND ts < TIMESTAMP '2018-06-01'")
    + f"SELECT {SEGMENT_SELECT}, ltv, ltv_cluster FROM lab"
)

LTV_CLUSTERS_SQL = RECURSIVE_CLEAN_CTE + _LABEL_CTES + "SELECT order_id, ltv, ltv_cluster FROM lab"

LTV_BY_SEGMENT_SQL = RECURSIVE_CLEAN_CTE + _LABEL_CTES + """
SELECT segment, count(*) AS n_accounts, avg(ltv) AS mean_ltv,
       count(*) FILTER (WHERE ltv_cluster = 0) AS n_class0,
       count(*) FILTER (WHERE ltv_cluster = 1) AS n_class1,
       count(*) FILTER (WHERE ltv_cluster = 2) AS n_class2
FROM lab GROUP BY segment
"""

SEGMENT_SCATTER_SQL = RECURSIVE_CLEAN_CTE + _LABEL_CTES + """
SELECT segment, overall_score, ltv, count(*) AS n_accounts FROM lab WHERE ltv < 3446 GROUP BY segment, overall_score, ltv
"""

_FEATURES = _LABEL_CTES + """
, feat AS (
    SELECT order_id, recency, recency_cluster, frequency, frequency_cluster, CAST(revenue AS DOUBLE) AS revenue,
           revenue_cluster, overall_score,
           CAST(CASE segment WHEN 'Low-Value' THEN 0 WHEN 'Mid-Value' THEN 1 WHEN 'High-Value' THEN 2 END AS INTEGER)
               AS segment_code,
           ltv_cluster AS label,
           CASE WHEN ('0x' || left(md5('56:' || order_id::VARCHAR), 8))::BIGINT % 10000 < 500
                THEN 'test' ELSE 'train' END AS split
    FROM lab
    WHERE recency IS NOT NULL AND frequency IS NOT NULL AND revenue IS NOT NULL AND segment IS NOT NULL)
, splits AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
"""

FEATURE_TABLE_SQL = RECURSIVE_CLEAN_CTE + _FEATURES + """
SELECT order_id, recency, recency_cluster, frequency, frequency_cluster, revenue, revenue_cluster, overall_score,
       segment_code, label
FROM feat
"""

ACCURACY_SQL = RECURSIVE_CLEAN_CTE + _FEATURES + """
SELECT s.split, count(f.order_id) AS n_rows, avg(CASE WHEN f.label = f.segment_code THEN 1.0 ELSE 0.0 END) AS accuracy
FROM splits s LEFT JOIN feat f USING (split) GROUP BY s.split
"""

CONFUSION_MATRIX_SQL = RECURSIVE_CLEAN_CTE + _FEATURES + """
SELECT s.split, CAST(a.l AS INTEGER) AS label, CAST(b.p AS INTEGER) AS prediction,
       count(f.order_id) AS n_rows
FROM splits s CROSS JOIN range(3) a(l) CROSS JOIN range(3) b(p)
LEFT JOIN feat f ON f.split = s.split AND f.label = a.l AND f.segment_code = b.p
GROUP BY s.split, a.l, b.p
"""

R_SQUARED_SQL = RECURSIVE_CLEAN_CTE + _FEATURES + """
, m AS (SELECT split, avg(label) AS mean_label FROM feat GROUP BY split)
SELECT s.split,
       CASE WHEN sum((f.label - m.mean_label) ^ 2) > 0
            THEN 1 - sum((f.label - f.segment_code) ^ 2) / sum((f.label - m.mean_label) ^ 2) END AS r_squared
FROM splits s LEFT JOIN feat f USING (split) LEFT JOIN m USING (split) GROUP BY s.split
"""

CLUSTER_PROFILE_SQL = RECURSIVE_CLEAN_CTE + _LABEL_CTES + """
, longp AS (
    SELECT 'recency' AS metric, recency_cluster AS cluster, CAST(recency AS DOUBLE) AS x FROM lab WHERE recency_cluster IS NOT NULL
    UNION ALL SELECT 'frequency', frequency_cluster, CAST(frequency AS DOUBLE) FROM lab WHERE frequency_cluster IS NOT NULL
    UNION ALL SELECT 'revenue', revenue_cluster, CAST(revenue AS DOUBLE) FROM lab WHERE revenue_cluster IS NOT NULL
    UNION ALL SELECT 'ltv', ltv_cluster, ltv FROM lab WHERE ltv_cluster IS NOT NULL)
SELECT metric, cluster, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM longp WHERE x IS NOT NULL GROUP BY metric, cluster
"""

# The ten numeric columns of the labelled table, in report order.
_CORR_COLUMNS = (
    "recency", "recency_cluster", "frequency", "frequency_cluster", "revenue", "revenue_cluster",
    "overall_score", "segment_code", "ltv", "ltv_cluster",
)


def _corr_expr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND var_samp({a}) FILTER (WHERE {both}) > 0 AND var_samp({b}) FILTER (WHERE {both}) > 0 "
        f"THEN corr({a}, {b}) FILTER (WHERE {both}) END"
    )


_CORR_CTES = _LABEL_CTES + """
, num AS (
    SELECT CAST(recency AS DOUBLE) AS recency, CAST(recency_cluster AS DOUBLE) AS recency_cluster,
           CAST(frequency AS DOUBLE) AS frequency, CAST(frequency_cluster AS DOUBLE) AS frequency_cluster,
           CAST(revenue AS DOUBLE) AS revenue, CAST(revenue_cluster AS DOUBLE) AS revenue_cluster,
           CAST(overall_score AS DOUBLE) AS overall_score,
           CAST(CASE segment WHEN 'Low-Value' THEN 0 WHEN 'Mid-Value' THEN 1 WHEN 'High-Value' THEN 2 END AS DOUBLE)
               AS segment_code,
           ltv, CAST(ltv_cluster AS DOUBLE) AS ltv_cluster
    FROM lab)
, corr_long AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_expr(a, b)} AS corr FROM num"
    for a in _CORR_COLUMNS
    for b in _CORR_COLUMNS
) + "\n)\n"

CORRELATION_MATRIX_SQL = RECURSIVE_CLEAN_CTE + _CORR_CTES + "SELECT col_a, col_b, corr FROM corr_long"

LABEL_CORRELATIONS_SQL = RECURSIVE_CLEAN_CTE + _CORR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a) AS INTEGER) AS position,
       col_a AS column_name, corr
FROM corr_long WHERE col_b = 'ltv_cluster'
ORDER BY position
"""

SEGMENTS_SQL = {
    "rfm_segments": RFM_SEGMENTS_SQL,
    "kmeans_fit": KMEANS_FIT_SQL,
    "recency_clusters": RECENCY_CLUSTERS_SQL,
    "frequency_clusters": FREQUENCY_CLUSTERS_SQL,
    "revenue_clusters": REVENUE_CLUSTERS_SQL,
    "score_profile": SCORE_PROFILE_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "one_hot_segments": ONE_HOT_SEGMENTS_SQL,
    "ltv_labels": LTV_LABELS_SQL,
    "ltv_clusters": LTV_CLUSTERS_SQL,
    "feature_window_labels": FEATURE_WINDOW_LABELS_SQL,
    "ltv_by_segment": LTV_BY_SEGMENT_SQL,
    "segment_scatter": SEGMENT_SCATTER_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "accuracy": ACCURACY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "r_squared": R_SQUARED_SQL,
    "cluster_profile": CLUSTER_PROFILE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "label_correlations": LABEL_CORRELATIONS_SQL,
}

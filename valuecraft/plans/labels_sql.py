"""Reference SQL (DuckDB dialect) for the capping reports in :mod:`valuecraft.plans.labels`."""

from valuecraft.plans.lines_sql import CLEAN_LINES_CTE

# Window revenue of the active accounts, raw and capped, as two stages.
STAGES_CTE = CLEAN_LINES_CTE + """
, rev AS (
    SELECT order_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS x
    FROM clean
    WHERE region = 'Varnholm' AND order_id IS NOT NULL
      AND ts >= TIMESTAMP '2018-06-01' AND ts < TIMESTAMP '2018-12-01'
    GROUP BY order_id
), fence AS (
    SELECT quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS cap FROM rev
), stages AS (
    SELECT 'raw' AS stage, x FROM rev
    UNION ALL
    SELECT 'capped', CASE WHEN x > cap THEN cap ELSE x END FROM rev, fence
)
"""

LTV_BOX_STATS_SQL = STAGES_CTE + """
, q AS (
    SELECT stage, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM stages GROUP BY stage
)
SELECT s.stage, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS low_whisker,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM stages s JOIN q USING (stage)
GROUP BY s.stage, q1, median, q3
"""

LTV_HISTOGRAM_SQL = STAGES_CTE + """
, b AS (SELECT stage, min(x) AS lo, max(x) AS hi FROM stages GROUP BY stage),
binned AS (
    SELECT s.stage,
           CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
    FROM stages s JOIN b USING (stage)
), counts AS (SELECT stage, bin, count(*) AS n FROM binned GROUP BY stage, bin)
SELECT b.stage, CAST(g.bin AS INTEGER) AS bin,
       lo + (g.bin - 1) * ((hi - lo) / 20) AS lower,
       lo + g.bin * ((hi - lo) / 20) AS upper,
       coalesce(n, 0) AS n_accounts
FROM b CROSS JOIN range(1, 21) g(bin)
LEFT JOIN counts c ON c.stage = b.stage AND c.bin = g.bin
"""

LABELS_SQL = {
    "ltv_box_stats": LTV_BOX_STATS_SQL,
    "ltv_histogram": LTV_HISTOGRAM_SQL,
}

"""Reference SQL (DuckDB dialect) for the line-table jobs in :mod:`valuecraft.plans.lines`.

Each statement runs over views named after the raw tables and states what
the matching job returns, independently of Spark; the tests compare the two.
Every statement starts from the same clean-line definition.
"""

# Clean lines: trimmed order time parsed as a date, or as a date, a space or 'T',
# and a time with an optional fraction; rows with other
# text are dropped, then product, quantity and one row per line_id.
CLEAN_LINES_CTE = r"""
WITH src AS (
    SELECT *, trim(created, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c
    FROM order_lines
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
              AND (length(c) = 10 OR (try_cast(substr(c, 12, 2) AS INTEGER) < 24
                                      AND try_cast(substr(c, 15, 2) AS INTEGER) < 60
                                      AND try_cast(substr(c, 18, 2) AS INTEGER) < 60))
             THEN try_strptime(substr(c, 1, 10), '%Y-%m-%d')
                  + to_microseconds(CASE WHEN length(c) = 10 THEN 0 ELSE
                        try_cast(substr(c, 12, 2) AS BIGINT) * 3600000000
                      + try_cast(substr(c, 15, 2) AS BIGINT) * 60000000
                      + try_cast(substr(c, 18, 2) AS BIGINT) * 1000000
                      + try_cast(rpad(substr(c, 21, 6), 6, '0') AS BIGINT) END)
        END AS ts
    FROM src
), clean AS (
    SELECT DISTINCT line_id, order_id, ts, region, product_id, quantity, unit_price_net,
        CAST(quantity * unit_price_net AS DECIMAL(27, 4)) AS amount,
        CAST(year(ts) * 100 + month(ts) AS INTEGER) AS year_month,
        export_id, loaded_at
    FROM parsed
    WHERE NOT (c IS NOT NULL AND c <> '' AND ts IS NULL)
      AND product_id IS NOT NULL AND quantity > 0
)
"""

CLEAN_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean"

REGION_SLICE_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean WHERE region = 'Varnholm'"

WINDOW_SLICE_SQL = CLEAN_LINES_CTE + """
SELECT * FROM clean
WHERE region = 'Varnholm' AND ts >= TIMESTAMP '2018-06-01' AND ts < TIMESTAMP '2018-12-01'
"""

NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
    SELECT count(*) FILTER (WHERE line_id IS NULL) AS line_id,
           count(*) FILTER (WHERE order_id IS NULL) AS order_id,
           count(*) FILTER (WHERE created IS NULL) AS created,
           count(*) FILTER (WHERE region IS NULL) AS region,
           count(*) FILTER (WHERE product_id IS NULL) AS product_id,
           count(*) FILTER (WHERE item_name IS NULL) AS item_name,
           count(*) FILTER (WHERE quantity IS NULL) AS quantity,
           count(*) FILTER (WHERE unit_price_net IS NULL) AS unit_price_net,
           count(*) FILTER (WHERE export_id IS NULL) AS export_id,
           count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
    FROM order_lines
) UNPIVOT (null_count FOR column_name IN (line_id, order_id, created, region, product_id, item_name,
                                           quantity, unit_price_net, export_id, loaded_at))
"""

DESCRIBE_NUMERIC_SQL = CLEAN_LINES_CTE + """
, long AS (
    SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM clean
    UNION ALL SELECT 'unit_price_net', CAST(unit_price_net AS DOUBLE) FROM clean
    UNION ALL SELECT 'amount', CAST(amount AS DOUBLE) FROM clean
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""

DESCRIBE_CREATED_SQL = CLEAN_LINES_CTE + """
, us AS (SELECT epoch_us(ts) AS u FROM clean WHERE region = 'Varnholm' AND ts IS NOT NULL),
q AS (
    SELECT count(*) AS n, sum(u::HUGEINT) AS total, min(u) AS lo, max(u) AS hi,
           list(u ORDER BY u) AS us
    FROM us
), pick AS (
    SELECT n, total, lo, hi, p, (n - 1) * p AS pos, us FROM q, (VALUES (0.25), (0.5), (0.75)) t(p)
), interp AS (
    SELECT p, n, total, lo, hi,
           us[CAST(floor(pos) AS BIGINT) + 1] AS a, us[CAST(ceil(pos) AS BIGINT) + 1] AS b, pos - floor(pos) AS frac
    FROM pick
)
SELECT max(n) AS n,
       make_timestamp(CAST(max(total) // max(n) AS BIGINT)) AS mean,
       make_timestamp(max(lo)) AS min,
       make_timestamp(max(CASE WHEN p = 0.25 THEN a + CAST(floor((b - a) * frac) AS BIGINT) END)) AS p25,
       make_timestamp(max(CASE WHEN p = 0.5 THEN a + CAST(floor((b - a) * frac) AS BIGINT) END)) AS p50,
       make_timestamp(max(CASE WHEN p = 0.75 THEN a + CAST(floor((b - a) * frac) AS BIGINT) END)) AS p75,
       make_timestamp(max(hi)) AS max
FROM interp
"""

COUNT_KEYS_SQL = CLEAN_LINES_CTE + "SELECT count(DISTINCT order_id) AS n_keys FROM clean"

KEY_LIST_SQL = CLEAN_LINES_CTE + "SELECT DISTINCT order_id FROM clean WHERE order_id IS NOT NULL"

LATEST_MONTH_SQL = CLEAN_LINES_CTE + "SELECT max(year_month) AS latest_year_month, max(ts) AS latest_ts FROM clean"

LINES_PER_REGION_SQL = CLEAN_LINES_CTE + """
SELECT region, count(*) AS n_lines FROM clean WHERE region IS NOT NULL GROUP BY region
ORDER BY n_lines DESC, region
"""

TOP_REGIONS_SQL = CLEAN_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_keys DESC, region) AS INTEGER) AS position, region, n_keys
FROM (SELECT region, count(DISTINCT order_id) AS n_keys FROM clean
      WHERE region IS NOT NULL AND order_id IS NOT NULL GROUP BY region)
QUALIFY position <= 10
"""

LATEST_LINES_SQL = CLEAN_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, line_id DESC) AS INTEGER) AS position,
       line_id, order_id, ts, amount
FROM clean WHERE region = 'Varnholm' AND ts IS NOT NULL
QUALIFY position <= 5
"""

DUPLICATE_LINES_SQL = """
SELECT line_id, count(*) AS copies, count(DISTINCT export_id) AS exports
FROM order_lines GROUP BY line_id HAVING count(*) > 1
"""

LATE_LINES_SQL = CLEAN_LINES_CTE + """
SELECT line_id, order_id, region, ts, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000) AS BIGINT) AS delay_days
FROM clean
WHERE ts IS NOT NULL AND epoch_us(loaded_at) - epoch_us(ts) > 72 * 3600000000
"""

MONTHLY_REVENUE_SQL = CLEAN_LINES_CTE + """
SELECT region, year_month, count(*) AS n_lines, count(DISTINCT order_id) AS n_keys,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS revenue
FROM clean WHERE region IS NOT NULL AND year_month IS NOT NULL
GROUP BY region, year_month
"""

WINDOW_REVENUE_SQL = CLEAN_LINES_CTE + """
SELECT order_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS window_revenue
FROM clean
WHERE region = 'Varnholm' AND order_id IS NOT NULL
  AND ts >= TIMESTAMP '2018-06-01' AND ts < TIMESTAMP '2018-12-01'
GROUP BY order_id
"""

LIFETIME_SUMMARY_SQL = CLEAN_LINES_CTE + """
, days AS (
    SELECT order_id, CAST(ts AS DATE) AS day, coalesce(sum(amount), 0) AS total
    FROM clean WHERE order_id IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '2018-12-01'
    GROUP BY order_id, CAST(ts AS DATE)
), per AS (
    SELECT order_id, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
           sum(total) AS total, arg_min(total, day) AS first_total
    FROM days GROUP BY order_id
)
SELECT order_id, CAST(n_days - 1 AS BIGINT) AS frequency,
       CAST(last_day - first_day AS BIGINT) AS recency,
       CAST(DATE '2018-12-01' - first_day AS BIGINT) AS t,
       CASE WHEN n_days > 1 THEN CAST(total - first_total AS DOUBLE) / (n_days - 1) ELSE 0.0 END AS monetary_value
FROM per
"""

LAST_PURCHASE_SQL = CLEAN_LINES_CTE + """
SELECT order_id, max(ts) AS last_ts FROM clean
WHERE region = 'Varnholm' AND order_id IS NOT NULL GROUP BY order_id
"""

RFM_TABLE_SQL = CLEAN_LINES_CTE + """
, acct AS (
    SELECT order_id, max(ts) AS last_ts, count(ts) AS frequency,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS revenue
    FROM clean WHERE region = 'Varnholm' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       CAST(floor((epoch_us((SELECT max(last_ts) FROM acct)) - epoch_us(last_ts)) / 86400000000) AS BIGINT) AS recency,
       frequency, revenue
FROM acct
"""

WINSORIZE_LTV_SQL = CLEAN_LINES_CTE + """
, rev AS (
    SELECT order_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS window_revenue
    FROM clean
    WHERE region = 'Varnholm' AND order_id IS NOT NULL
      AND ts >= TIMESTAMP '2018-06-01' AND ts < TIMESTAMP '2018-12-01'
    GROUP BY order_id
), q AS (
    SELECT quantile_cont(CAST(window_revenue AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(window_revenue AS DOUBLE), 0.75) AS q3 FROM rev
)
SELECT order_id, window_revenue,
       CASE WHEN CAST(window_revenue AS DOUBLE) > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
            ELSE CAST(window_revenue AS DOUBLE) END AS capped,
       q3 + 1.5 * (q3 - q1) AS cap
FROM rev, q
"""

PROFILE_ORDER_LINES_SQL = CLEAN_LINES_CTE + """
, nulls AS (""" + NULL_COUNTS_SQL + """),
long AS (
    SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM clean
    UNION ALL SELECT 'unit_price_net', CAST(unit_price_net AS DOUBLE) FROM clean
    UNION ALL SELECT 'amount', CAST(amount AS DOUBLE) FROM clean
), stats AS (
    SELECT column_name, CAST(count(v) AS DOUBLE) AS "count", avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM long GROUP BY column_name
)
SELECT 'raw' AS stage, column_name, 'nulls' AS statistic, CAST(null_count AS DOUBLE) AS value FROM nulls
UNION ALL
SELECT 'clean', column_name, statistic, value
FROM stats UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, std, min, p25, p50, p75, max))
UNION ALL
SELECT 'clean', 'order_id', 'distinct', CAST(count(DISTINCT order_id) AS DOUBLE) FROM clean
UNION ALL
SELECT 'clean', 'year_month', 'max', CAST(max(year_month) AS DOUBLE) FROM clean
"""

QUARANTINE_LINES_SQL = CLEAN_LINES_CTE.replace("), clean AS (", "), unused AS (") + """
SELECT DISTINCT line_id, order_id, created, region, export_id, loaded_at, 'unparseable created' AS reason
FROM parsed WHERE c IS NOT NULL AND c <> '' AND ts IS NULL
"""

# Query name -> reference statement, for the jobs above.
ACCOUNT_FIRST_SEEN_SQL = CLEAN_LINES_CTE + """
SELECT order_id, min(ts) FILTER (WHERE ts <> TIMESTAMP '1900-01-01') AS first_ts,
       max(ts) FILTER (WHERE ts <> TIMESTAMP '1900-01-01') AS last_ts
FROM clean WHERE order_id IS NOT NULL GROUP BY order_id
"""

COHORT_RETENTION_SQL = CLEAN_LINES_CTE + """
, known AS (
    SELECT order_id, date_trunc('month', ts) AS m, amount FROM clean
    WHERE order_id IS NOT NULL AND ts <> TIMESTAMP '1900-01-01'
), first AS (SELECT order_id, min(m) AS cohort FROM known GROUP BY order_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT CAST(year(cohort) * 100 + month(cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', cohort, m) AS INTEGER) AS months_later, cohort_size,
       count(DISTINCT order_id) AS n_active, count(DISTINCT order_id) / cohort_size AS retention,
       coalesce(sum(amount), 0) AS revenue
FROM known JOIN first USING (order_id) JOIN sizes USING (cohort) GROUP BY cohort, m, cohort_size
"""

LINES_SQL = {
    "ingest_order_lines": CLEAN_LINES_SQL,
    "region_slice": REGION_SLICE_SQL,
    "window_slice": WINDOW_SLICE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "describe_created": DESCRIBE_CREATED_SQL,
    "count_keys": COUNT_KEYS_SQL,
    "key_list": KEY_LIST_SQL,
    "latest_month": LATEST_MONTH_SQL,
    "lines_per_region": LINES_PER_REGION_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "latest_lines": LATEST_LINES_SQL,
    "duplicate_lines": DUPLICATE_LINES_SQL,
    "late_lines": LATE_LINES_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "window_revenue": WINDOW_REVENUE_SQL,
    "lifetime_summary": LIFETIME_SUMMARY_SQL,
    "last_purchase": LAST_PURCHASE_SQL,
    "rfm_table": RFM_TABLE_SQL,
    "winsorize_ltv": WINSORIZE_LTV_SQL,
    "profile_order_lines": PROFILE_ORDER_LINES_SQL,
    "quarantine_lines": QUARANTINE_LINES_SQL,
    "account_first_seen": ACCOUNT_FIRST_SEEN_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
}

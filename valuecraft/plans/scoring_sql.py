"""Reference SQL (DuckDB dialect) for request parsing and the hash split."""

from valuecraft.plans.lines_sql import CLEAN_LINES_CTE

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _field(name: str) -> str:
    t = f"trim({name}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast(ltrim({t}, '+') AS BIGINT) END"


PARSE_REQUESTS_SQL = f"""
WITH p AS (
    SELECT request_id,
           {_field('recency')} AS recency,
           {_field('frequency')} AS frequency,
           {_field('revenue')} AS revenue,
           {_field('segment')} AS segment_code
    FROM score_requests
)
SELECT request_id, recency, frequency, revenue, segment_code,
       CASE WHEN recency IS NULL THEN 'recency' WHEN frequency IS NULL THEN 'frequency'
            WHEN revenue IS NULL THEN 'revenue' WHEN segment_code IS NULL THEN 'segment' END AS error
FROM p
"""

# Accounts of the default region with a timed clean line are the labelled accounts with all features.
TRAIN_TEST_SPLIT_SQL = CLEAN_LINES_CTE + """
SELECT order_id,
       CASE WHEN ('0x' || left(md5('56:' || order_id::VARCHAR), 8))::BIGINT % 10000 < 500
            THEN 'test' ELSE 'train' END AS split
FROM clean WHERE region = 'Varnholm' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(ts) > 0
"""

SCORING_SQL = {
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
}

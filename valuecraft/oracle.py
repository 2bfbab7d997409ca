"""Reference SQL statements (DuckDB dialect) by query name.

They are written independently of the Spark jobs and serve as the tests'
definition of each result that plain SQL can state.
"""

from valuecraft.plans.labels_sql import LABELS_SQL
from valuecraft.plans.lines_sql import LINES_SQL
from valuecraft.plans.scoring_sql import SCORING_SQL
from valuecraft.plans.segments_sql import SEGMENTS_SQL

ORACLE_SQL: dict[str, str] = {**LINES_SQL, **LABELS_SQL, **SCORING_SQL, **SEGMENTS_SQL}

"""Customer-value analytics on Spark.

Raw order-item exports go in; per-account recency, frequency and revenue
(RFM), ordered cluster scores, value segments, six-month lifetime-value
classes, trained class models and scored form posts come out.

Layout:

* ``sources``    -- typed readers for the raw tables and workbook exports.
* ``functions``  -- ``Column`` helpers (time parsing, segment rules, hashing).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks
  (cleaning, slicing, RFM aggregation, exact quantiles, one-dimensional
  k-means, distribution tables, nearest neighbours, evaluation metrics).
* ``plans``      -- the end-to-end jobs, one function per report or table.
* ``streaming``  -- Structured Streaming versions of the ingest, the RFM
  state, the monthly revenue rollup and request scoring.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside Spark tasks (pandas UDFs, mapInPandas) is
# shipped with the task, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

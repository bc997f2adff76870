"""Card-settlement reconciliation on Spark.

A merchant presents card sales ("coupons") per branch, card and daily batch;
card processors pay each batch later and publish monthly statements.  This
package loads both sides as DataFrames, extracts settlement lines from
statement text, totals both sides per batch key and reports every presented
batch as paid, unpaid or mismatched.

Sub-packages:

* ``functions`` - column expressions (money, dates, keys, report cells).
* ``sources``   - readers for coupon uploads, statement files and ledgers.
* ``operators`` - DataFrame-to-DataFrame transforms (extraction, matching,
  analytics).
* ``plans``     - end-to-end jobs that write tables and reports.
* ``streaming`` - restartable Structured Streaming loads and totals.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the statement decoder, the name
# normaliser) is shipped with the task, so executors need not install the
# package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

KEY = ["month", "year", "branch", "card", "batch"]

__all__ = ["KEY"]

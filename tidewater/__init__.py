"""tidewater: batch and streaming analytics jobs written on Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions (text cleaning, strict number parsing,
  IPv4 numbers, JSON fields, local-time labels).
* ``operators`` - DataFrame to DataFrame building blocks (word counts,
  rankings, range lookups, size-checked joins, folds, layout).
* ``sources`` - readers and writers (text, CSV, JSON, Parquet, catalog
  tables, JDBC, wide-column cells, spreadsheets).
* ``plans`` - whole jobs over the raw tables: text, web logs, IP location,
  ratings, orders, staff, events, member orders, scores.
* ``streaming`` - Structured Streaming versions of the order and word jobs.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Ship this package's Python functions (state functions, pandas UDFs, the
# custom stream source) to executors by value, so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

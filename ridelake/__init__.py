"""ridelake: a month-partitioned taxi-trip data lake on Spark.

Landed trip files are conformed into a raw table partitioned by month and
file, curated into a typed and deduplicated rides table, kept current by
Structured Streaming, and queried with DataFrames or Spark SQL.

Sub-packages:

* ``functions``  column expressions (file-name month, ANSI-off casts, URL keys)
* ``sources``    readers for the landing log, bus log, catalog log and manifests
* ``operators``  DataFrame-to-DataFrame steps (conform, project, dedup, route,
                 report)
* ``plans``      jobs that write tables: ingest, upsert, curate, fetch
* ``streaming``  checkpointed streaming versions of the jobs

Functions that run inside Spark tasks are shipped to the executors by value, so
executors need no install of this package.
"""

import sys

from pyspark import cloudpickle

from ridelake.config import LakeConfig

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["LakeConfig"]

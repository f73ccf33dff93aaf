"""Operators that prepare text for training language models.

Each module holds one operator and the function of (spark, input folder) that
runs it over the document tables.  Functions that run inside Spark tasks are
shipped to the executors by value, so executors need numpy, pandas, pyarrow,
xxhash and zstandard but no install of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

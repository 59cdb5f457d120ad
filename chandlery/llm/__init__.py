"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own interface and a ``*_job(spark,
data_dir)`` function that applies it to the whole tables of a data folder
(``documents``, ``pages``, ``benchmark``, ``labels``).

Functions that run in Python workers are serialised by value, so executors
need numpy, pandas and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function over DataFrames, and the
job that applies it to a folder of Parquet tables.  Nothing else in dockscope
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

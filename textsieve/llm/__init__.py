"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames and, below it, the job that runs
the operator over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions by value, so that executors need
# not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

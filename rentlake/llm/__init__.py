"""Preparation of text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and, beside
it, a function of (spark, folder) that applies it to the tables of a folder.
Python stages are shipped to the executors by value, so they need no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

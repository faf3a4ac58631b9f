"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents; ``queries`` applies
them to stored tables.  Nothing else in the library imports this package.

Functions of this package that run inside Spark tasks travel with the job, so
executors need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

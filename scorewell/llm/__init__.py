"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside Spark tasks are sent to the executors by value,
so the executors need numpy, pandas and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""DataFrame operators: scoring, evaluation, calibration, training, profiling, deduplication, targeting.

Functions of this package that run inside Spark tasks are sent to the executors by value,
so the executors need numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

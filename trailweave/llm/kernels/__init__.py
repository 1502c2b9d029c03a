"""Executor-side kernels that run inside Spark tasks on already partitioned rows.

Kernels import only other kernels and are pickled by value, so this package does not need to be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""NumPy kernels that run inside Spark tasks on pre-partitioned rows.

They cover only the recursive steps that SQL cannot express. They import nothing from the rest of
the package and are pickled by value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""NumPy and Arrow kernels that the corpus operators run inside tasks, on blocks of bounded size.

The kernels are pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

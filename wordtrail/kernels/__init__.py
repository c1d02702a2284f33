"""NumPy and Arrow routines that run inside tasks, on batches that Spark has partitioned.

They are pickled by value with their tasks, so executors do not need this package installed.
"""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def broadcast(spark: SparkSession, kernel: object) -> Broadcast:
    """Broadcast an object together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(kernel))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, kernel: object) -> None:
        self.kernel = kernel

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.kernel),)

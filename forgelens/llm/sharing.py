"""Helpers for broadcasting a bounded-size model to every worker once."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Broadcasts use standard pickle, which serializes classes only by reference.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))

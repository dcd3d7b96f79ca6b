"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Serializes with cloudpickle, as a broadcast's plain pickle stores classes by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each worker process loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))

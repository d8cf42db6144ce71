"""Broadcast models and lookup tables to the Python workers, subject to a size limit."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from crestcast.errors import ModelError

MAX_BYTES = 256 << 20


class PerWorker:
    """An object built lazily once per Python worker and reused, with its caches, across tasks.

    ``factory`` and its arguments are broadcast, so only this small handle is serialized per task.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args: object):
        if len(payload := cloudpickle.dumps((factory, args))) > MAX_BYTES:
            raise ModelError(
                f"{len(payload)} bytes are too many to send to every worker"
            )
        self._shelf = spark.sparkContext.broadcast({"recipe": payload})

    @classmethod
    def holding(cls, spark: SparkSession, value: object) -> "PerWorker":
        """Broadcast an already constructed value."""
        return cls(spark, lambda: value)

    def get(self):
        """Return the current worker's instance, building it on first access."""
        cache = self._shelf.value
        if "built" not in cache:
            factory, args = cloudpickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
        return cache["built"]

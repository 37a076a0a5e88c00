"""Memory management for Python workers: Arrow batch sizing and caching objects across tasks."""

import gc
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Each task holds several off-heap copies of its batch, which adds up to hundreds of megabytes at
    Spark's default of 64 MB. Spark reads the setting at execution time, so it is left set. It does
    not affect results, and a text larger than the limit is still sent intact.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per worker and caches the result.

    Everything ``factory`` references is broadcast, so its size must be bounded. The result replaces
    the factory in the worker's broadcast value. Workers are reused across jobs, so memory left over
    from earlier jobs is released before the object is built.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            _release_unused_memory()
            cache["built"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["built"]

    return get_or_create


def _release_unused_memory() -> None:
    """Return unused memory to the OS, as Arrow's and NumPy's allocators cannot share it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

"""Share executor memory between concurrent model fits.

A fit scans its cached rows once per tree level. Too many concurrent fits evict each other's cached data
to disk and all slow down. Waiting for capacity affects only when a fit runs, never its result.
"""

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Condition

from pyspark.sql import DataFrame, SparkSession

CACHE_BYTES_CONFIG_KEY = "spark.foreloom.cacheBytes"


class FractionalSemaphore:
    """A semaphore with fractional shares and a total capacity of 1. A share above 1 gets exclusive access."""

    def __init__(self):
        self._shares: list[float] = []
        self._returned = Condition()
        self._is_holder = ContextVar("is_holder", default=False)

    @contextmanager
    def take(self, share: float) -> Iterator[None]:
        """Acquire a share, blocking until it fits. Reentrant calls succeed immediately to avoid self-deadlock."""
        with self._returned:
            self._returned.wait_for(
                lambda: self._is_holder.get()
                or not self._shares
                or sum(self._shares) + share <= 1
            )
            self._shares.append(share)
        token = self._is_holder.set(True)
        try:
            yield
        finally:
            self._is_holder.reset(token)
            with self._returned:
                self._shares.remove(share)
                self._returned.notify_all()


def get_cache_capacity(rows: DataFrame) -> int:
    """Return the executors' total on-heap storage memory in bytes, unless overridden in the session config."""
    spark = rows.sparkSession
    if (configured_bytes := spark.conf.get(CACHE_BYTES_CONFIG_KEY, None)) is not None:
        return max(int(configured_bytes), 1)
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return max(sum(executor.totalOnHeapStorageMemory() for executor in executors), 1)


@contextmanager
def caching(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block, then unpersist it and delete its shuffle files.

    Spark would otherwise keep those files for as long as the DataFrame is referenced.
    """
    cached_df, rdd = rows.persist(), None
    try:
        rdd = cached_df.rdd
        # Traverse the lineage, since Spark only cleans up dependencies that have already been resolved.
        rdd.toDebugString()
        yield cached_df
    finally:
        cached_df.unpersist()
        if rdd is not None:
            rdd.cleanShuffleDependencies(blocking=True)


def release_unused_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, which Spark needs to delete the shuffle files of completed fits."""
    gc.collect()
    spark._jvm.System.gc()

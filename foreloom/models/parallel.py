"""Run independent model fits concurrently.

Each fit is a long sequence of short Spark jobs. Submitting several fits at once keeps the executors
busy between jobs.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.values import is_in
from foreloom.schema import HORIZONS
from foreloom.sources.scratch import materialize

MAX_CONCURRENT_FITS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, inheriting the caller's Spark job group and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        # Wrap the function once per item so each gets its own copy of the caller's job properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def get_present_horizons(df: DataFrame, horizons: Iterable[int]) -> list[int]:
    """Return the requested horizons that have at least one row, in ascending order."""
    horizon_rows = (
        df.filter(is_in("horizon", horizons)).select("horizon").distinct().collect()
    )
    return sorted(row.horizon for row in horizon_rows)


def map_horizons(
    df: DataFrame,
    func: Callable[[DataFrame], Result],
    horizons: Iterable[int] = HORIZONS,
) -> dict[int, Result]:
    """Apply ``func`` to the rows of each requested horizon in parallel, skipping empty horizons."""
    present_horizons = get_present_horizons(df, horizons)
    results = run_in_parallel(
        df.sparkSession,
        lambda horizon: func(df.filter(f"horizon = {horizon}")),
        present_horizons,
    )
    return dict(zip(present_horizons, results, strict=True))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union per-horizon or per-fold DataFrames by column name."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("None of the requested horizons has any rows")
    return reduce(DataFrame.unionByName, dfs)


def materialize_predictions(predictions: Iterable[DataFrame]) -> DataFrame:
    """Union the predictions and materialize them as evenly sized files, so inference runs only once."""
    return materialize(union_all(predictions).hint("rebalance"))

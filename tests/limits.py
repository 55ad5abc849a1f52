"""Threshold overrides that force small test inputs to use the execution plans for large or skewed data."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from foreloom.scaling.sizing import (
    MAX_BROADCAST_BYTES,
    MAX_SKEW_FACTOR,
    MAX_GROUP_ROWS,
    SMALL_INPUT_BYTES,
)

LARGE_INPUT = {SMALL_INPUT_BYTES.setting: 0}
SKEWED_INPUT = LARGE_INPUT | {
    MAX_GROUP_ROWS.setting: 7,
    MAX_SKEW_FACTOR.setting: 0,
    MAX_BROADCAST_BYTES.setting: 0,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Apply session settings and unset them on exit. Previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)

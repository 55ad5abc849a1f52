"""Spark session setup tuned for wide DataFrames. These settings affect performance only, not results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_JIT_METHOD_BYTES = 8000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_session(spark: SparkSession) -> SparkSession:
    """Cap generated method size at the JIT compilation limit, unless the session already sets a limit.

    By default, whole-stage codegen fuses a stage over 90 columns into one method too large to
    JIT-compile. The JVM interprets it instead, which is several times slower.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, _MAX_JIT_METHOD_BYTES)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Apply the `tune_session` setting only within this context, since the caller may own the session."""
    with _temporary_conf_default(spark, METHOD_LIMIT_SETTING, _MAX_JIT_METHOD_BYTES):
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    with _temporary_conf_default(spark, SHUFFLE_CLEANUP_SETTING, True):
        yield


def start_session(
    app_name: str = "foreloom", local_cores: int | None = None
) -> SparkSession:
    """Start a tuned session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    # A single feature table generates more classes than the default codegen cache holds.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.codegen.cache.maxEntries", 2000
    )
    if local_cores is not None:
        local_conf = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.driver.memory": "4g",
            "spark.ui.enabled": False,
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_conf)
    return tune_session(builder.getOrCreate())


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)

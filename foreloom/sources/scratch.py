"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foreloom.session import is_local, releasing_shuffles
from foreloom.sources.folders import TemporaryFolder
from foreloom.sources.tables import COMPACT_PARQUET_OPTIONS, no_dictionary_options

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it for MLlib checkpoints if no directory is set.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="foreloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_folder
    if cache_key not in _application_folders:
        folder = TemporaryFolder(spark, shared_folder)
        folder.remove_at_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when the active `scratch_scope` or the application exits."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. Write out any results before exiting."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a scratch path for a trial run."""
    return output_dir or new_scratch_path(spark)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    # An array stores unrelated features in one Parquet column, so dictionary encoding saves no space.
    array_columns = [
        f"{name}.list.element"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    rows.write.options(**no_dictionary_options(array_columns)).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copy(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like `materialize`, for large DataFrames: release shuffle files after the write and delete the copy on exit."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    try:
        with releasing_shuffles(spark):
            rows.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
                *partition_by
            ).parquet(f"{folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.remove()

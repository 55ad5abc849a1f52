"""Parquet readers and writers for input tables and job outputs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import select_columns
from foreloom.functions.values import is_in
from foreloom.schema import OUTCOME_COLUMNS, PanelColumns, validate_schema
from foreloom.session import releasing_shuffles
from foreloom.sources.folders import publishing

# Use large pages: Parquet abandons a column's dictionary encoding unless it saves space on the first page.
# Use small row groups: a task buffers an entire row group in memory.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 100_000,
    "parquet.block.size": 64 * 2**20,
}
# Persistent tables justify slower, stronger compression than the default zstd level of 3.
_PERSISTENT_PARQUET_OPTIONS = COMPACT_PARQUET_OPTIONS | {
    "parquet.compression.codec.zstd.level": 7
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def get_panel_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the training and test panels."""
    return get_table_path(data_dir, "panel_train"), get_table_path(
        data_dir, "panel_test"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its stored schema against the requirements for that table."""
    return validate_schema(spark.read.parquet(get_table_path(data_dir, name)), name)


def read_horizons(spark: SparkSession, path: str, horizons: Iterable[int]) -> DataFrame:
    """Read the given horizons of a panel. Partition pruning applies if it is partitioned by horizon."""
    return spark.read.parquet(path).filter(is_in("horizon", horizons))


def read_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test panels."""
    return read_table(spark, data_dir, "panel_train"), read_table(
        spark, data_dir, "panel_test"
    )


def read_mapped_panels(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    column_mapping: PanelColumns,
    horizons: Iterable[int],
) -> tuple[DataFrame, DataFrame]:
    """Read the given horizons of the training and test panels, mapping custom column names to the standard ones."""
    horizon_filter = is_in("horizon", horizons)
    train, test = (
        column_mapping.standardise(spark.read.parquet(path))
        for path in (train_path, test_path)
    )
    return validate_schema(train, "panel_train").filter(
        horizon_filter
    ), validate_schema(test, "panel_test").filter(horizon_filter)


def union_panels(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both panels using the training panel's columns, adding a ``panel`` column to identify the source.

    Columns are matched by name. Labels and weights in the test panel are set to null.
    """
    common_columns = [
        name
        for name in train.columns
        if name in test.columns and name not in OUTCOME_COLUMNS
    ]
    unlabelled_test = select_columns(test, common_columns).selectExpr(
        "*", "'test' AS panel"
    )
    return train.selectExpr("*", "'train' AS panel").unionByName(
        unlabelled_test, allowMissingColumns=True
    )


def read_stacked_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both panels so that each series spans its training and test rows."""
    return union_panels(*read_panels(spark, data_dir))


def no_dictionary_options(columns: Iterable[str]) -> dict[str, bool]:
    """Return Parquet write options that disable dictionary encoding for the given columns."""
    return {f"parquet.enable.dictionary#{name}": False for name in columns}


def store_table(
    rows: DataFrame, path: str, *partition_by: str, continuous: Iterable[str] = ()
) -> DataFrame:
    """Write a DataFrame to ``path``, overwriting any existing table, and read it back.

    Dictionary encoding is disabled for the high-cardinality ``continuous`` columns to save write time.
    """
    spark = rows.sparkSession
    with publishing(spark, path) as staging_path:
        rows.write.options(**no_dictionary_options(continuous)).partitionBy(
            *partition_by
        ).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


def store_parts(parts: Sequence[DataFrame], path: str, *partition_by: str) -> DataFrame:
    """Write a table one part at a time with `append_part`, for outputs much larger than their input.

    As with `store_table`, an existing table is replaced only after the write completes.
    """
    spark = parts[0].sparkSession
    with publishing(spark, path) as staging_path:
        for part in parts:
            append_part(part, staging_path, *partition_by)
    return spark.read.schema(parts[0].schema).parquet(path)


def append_part(
    part: DataFrame, path: str, *partition_by: str, continuous: Iterable[str] = ()
) -> None:
    """Append a DataFrame to a table with strong lossless compression, then release its shuffle files.

    Dictionary encoding is disabled for the ``continuous`` columns. Parquet evaluates its benefit before
    compression, so it often keeps dictionaries that make the compressed file larger.
    """
    options = _PERSISTENT_PARQUET_OPTIONS | no_dictionary_options(continuous)
    with releasing_shuffles(part.sparkSession):
        part.write.options(**options).mode("append").partitionBy(*partition_by).parquet(
            path
        )

"""Helpers that apply named SQL expressions to a DataFrame in a single projection or aggregation."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foreloom.functions.values import array, transform_array, quoted, text


def with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of name to SQL expression. Replaced columns keep their position."""
    new_exprs = {name: f"{sql} AS {quoted(name)}" for name, sql in columns.items()}
    if new_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *new_exprs.values())
    existing_exprs = {name: quoted(name) for name in df.columns}
    return df.selectExpr(*(existing_exprs | new_exprs).values())


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[str], str]
) -> DataFrame:
    """Apply an expression builder to each named column, skipping columns that do not exist."""
    existing_columns = set(df.columns)
    return with_columns(
        df,
        {name: transform(quoted(name)) for name in names if name in existing_columns},
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name, escaping any special characters."""
    return df.selectExpr(*map(quoted, names))


def aggregate(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute aggregates from a mapping of name to SQL expression."""
    agg_exprs = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items()]
    return df.groupBy(*keys).agg(*agg_exprs)


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    transform: Callable[[str], str] | None = None,
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, a 0-based ``column_no`` and an optionally transformed ``value``.

    Integer indexes group and sort much faster than names; use `column_name` to map them back.
    """
    values = array(map(quoted, columns))
    array_df = df.selectExpr(
        *id_columns,
        f"{transform_array(values, transform) if transform else values} AS _cells",
    )
    # The array is never empty. The outer variant stops Spark from evaluating it twice for an emptiness check.
    return array_df.selectExpr(
        "*", "posexplode_outer(_cells) AS (column_no, value)"
    ).drop("_cells")


def column_name(columns: Sequence[str]) -> str:
    """Build an expression that maps the ``column_no`` from `melt` back to its column name."""
    return f"{array(map(text, columns))}[column_no]"


def create_from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, such as model metrics, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )

"""Downcast numeric columns to smaller data types."""

from pyspark.sql import DataFrame

from foreloom.functions.frames import with_columns
from foreloom.functions.values import array, quoted, text
from foreloom.operators.cleaning import get_floating_columns

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def describe_types(df: DataFrame) -> DataFrame:
    """List each ``column_name`` with its ``data_type`` and, for integer columns, its minimum and maximum."""

    def build_stats_expr(name: str, dtype: str) -> str:
        value_expr = f"bigint({quoted(name) if dtype in INTEGER_BITS else 'NULL'})"
        return (
            f"named_struct('column_name', {text(name)}, 'data_type', {text(dtype)},"
            f" 'min_value', min({value_expr}), 'max_value', max({value_expr}))"
        )

    stats_df = df.selectExpr(
        f"{array(build_stats_expr(name, dtype) for name, dtype in df.dtypes)} AS entries"
    )
    return stats_df.selectExpr("inline(entries)")


def downcast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast each integer column to the narrowest type that fits, and floating-point columns to 32-bit floats."""
    target_types = dict.fromkeys(get_floating_columns(df), "float")
    for name, dtype, min_value, max_value in describe_types(df).collect():
        if dtype in INTEGER_BITS:
            target_types[name] = narrowest_integer_type(min_value or 0, max_value or 0)
    return with_columns(
        df,
        {
            name: f"CAST({quoted(name)} AS {dtype})"
            for name, dtype in target_types.items()
        },
    )


def narrowest_integer_type(min_value: int, max_value: int) -> str:
    """Return the narrowest integer type that can represent the given range."""
    return next(
        dtype
        for dtype, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= min_value and max_value < 2 ** (bits - 1)
    )

"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "panel_train",
    "panel_test",
    "panel_updates",
    "holdout_predictions",
    "oof_predictions",
    "raw_predictions",
    "submissions",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``.

    The tables are loaded first, because DuckDB's Parquet scans rely on column statistics, which ignore NaN.
    """
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if name in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    actual, expected = (_to_sorted_table(rows) for rows in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], tolerance, name)


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    sort_columns = [
        field.name
        for field in table.schema
        if pa.types.is_string(field.type) or pa.types.is_integer(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float, name: str
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            pc.list_value_length(actual), pc.list_value_length(expected), err_msg=name
        )
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), tolerance, name
        )
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=tolerance,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            actual.to_numpy(), expected.to_numpy(), err_msg=name
        )

"""Exact medians for many columns at once, without unpivoting to one row per value."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate
from foreloom.functions.values import quoted
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.window import GroupWindow
from foreloom.sources.scratch import materialize

_BLOCK_CELLS = 4_000_000
_BINS_PER_BLOCK = 256


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_values`` (excluding null and NaN) and the exact ``median`` for each ``column_no``.

    The first pass splits each sorted block of values into bins. Rounding values down to their bin's
    minimum gives a lower bound on the middle values, and rounding up to its maximum gives an upper
    bound, so two small histograms bound the median. The second pass clips all values to those bounds,
    which preserves the middle values and leaves few distinct values to count.
    """
    n_bins = _BINS_PER_BLOCK

    def count_binned_values(
        _: int, values: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        edges = np.unique(np.linspace(0, len(values), n_bins + 1).astype(np.int64))
        values, counts = np.sort(values), np.diff(edges)
        return [(values[edges[:-1]], counts), (values[edges[1:] - 1], counts)]

    values_df = df.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(columns))
    )
    bounds_df = aggregate(
        _find_median_bounds(_aggregate_value_counts(values_df, count_binned_values)),
        ["column_no"],
        {"low": "min(below)", "high": "max(above)"},
    )
    bounds = {
        row.column_no: (row.low, row.high) for row in bounds_df.dropna().collect()
    }

    def count_clipped_values(
        column_no: int, values: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            np.unique(
                np.clip(values, *bounds.get(column_no, (0, 0))), return_counts=True
            )
        ]

    median_sql = "IF(below = above, below, 0.5d * below + 0.5d * above) AS median"
    return _find_median_bounds(
        _aggregate_value_counts(values_df, count_clipped_values)
    ).selectExpr("column_no", "n_rows", "n_values", median_sql)


def _aggregate_value_counts(
    values_df: DataFrame,
    count_fn: Callable[[int, np.ndarray], list[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Merge the histograms that ``count_fn`` computes per column and block. NaN values are counted as null."""
    rows_per_block = max(_BLOCK_CELLS // len(values_df.columns), 1)

    def process_block(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column_no, column in enumerate(pa.Table.from_batches(batches).columns):
            valid_values = column.to_numpy()
            valid_values = valid_values[~np.isnan(valid_values)]
            for histogram_no, (values, counts) in enumerate(
                count_fn(column_no, valid_values)
            ):
                values = pa.array(np.append(values, np.nan), from_pandas=True)
                index_arrays = (
                    np.full(len(values), index, np.int32)
                    for index in (column_no, histogram_no)
                )
                counts = np.append(counts, len(column) - len(valid_values))
                yield pa.record_batch(
                    [*index_arrays, values, counts],
                    ["column_no", "tally_no", "value", "length"],
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= rows_per_block:
                yield from process_block(block)
                block = []
        if block:
            yield from process_block(block)

    partial_counts_df = values_df.mapInArrow(
        process_partition, "column_no int, tally_no int, value double, length bigint"
    )
    return materialize(
        aggregate(
            partial_counts_df,
            ["column_no", "tally_no", "value"],
            {"length": "sum(length)"},
        )
    )


def _find_median_bounds(histograms_df: DataFrame) -> DataFrame:
    """Return each histogram's two middle values as ``below`` and ``above``. They are equal for an odd count."""
    keys = ["column_no", "tally_no"]
    non_null_count_sql = "IF(value IS NULL, 0, length)"
    totals_df = aggregate(
        histograms_df,
        keys,
        {"n_rows": "sum(length)", "n_values": f"sum({non_null_count_sql})"},
    )
    window = GroupWindow(keys, ["value"])
    cumulative_df = window.apply(
        histograms_df,
        {"_end": window.running("sum", non_null_count_sql, include_current=True)},
    )
    bound_exprs = {
        "below": "min(value) FILTER (WHERE _end > (n_values - 1) div 2)",
        "above": "min(value) FILTER (WHERE _end > n_values div 2)",
    }
    return aggregate(
        lookup_join(cumulative_df, totals_df, keys, spread_by="value"),
        [*keys, "n_rows", "n_values"],
        bound_exprs,
    )

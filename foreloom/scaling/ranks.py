"""Exact fractional ranks within groups of any size."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, melt, with_columns
from foreloom.functions.values import array
from foreloom.functions.windows import FULL_PARTITION_FRAME, over
from foreloom.scaling.groups import POSITION_COLUMN, ChunkedGroupStrategy
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.sizing import (
    ConfigurableLimit,
    find_skewed_groups,
    has_small_inputs,
)

RANKED_CELLS_PER_TASK = ConfigurableLimit(
    "spark.foreloom.rankedCellsPerTask", 1_000_000
)


def fractional_ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_columns: Mapping[str, str],
    keep_columns: Sequence[str] = ("id",),
) -> DataFrame:
    """Rank each unique ``id`` within its group; ``rank_columns`` maps output names to input columns.

    Ranks start at 1 and are divided by the number of non-null values. Ties get their average rank,
    and nulls stay null. ``keep_columns`` are passed through to the result and must include ``id``.
    """
    if not rank_columns:
        return df.select(*keep_columns)
    id_columns = list(dict.fromkeys([*keep_columns, *keys]))
    df = df.select(*id_columns, *rank_columns.values())
    skewed_groups = find_skewed_groups(df, keys, can_spill=True)
    regular_df, skewed_df = (
        (df, None) if skewed_groups is None else skewed_groups.split(df)
    )
    # Shuffle once by group, then unpivot so that a single sort ranks all columns.
    repartition_args = (
        keys
        if has_small_inputs(df)
        else [_estimate_task_count(df, len(rank_columns)), *keys]
    )
    melted_df = melt(
        regular_df.repartition(*repartition_args),
        id_columns,
        list(rank_columns.values()),
    )
    ranked_df = _pivot_ranks(
        _rank_whole_groups(melted_df, keys), id_columns, rank_columns
    )
    if skewed_groups is not None:
        melted_df = melt(skewed_df, id_columns, list(rank_columns.values()))
        ranked_df = ranked_df.unionByName(
            _pivot_ranks(
                _rank_skewed_groups(melted_df, keys, skewed_groups.chunk_rows),
                id_columns,
                rank_columns,
            )
        )
    return ranked_df.select(*keep_columns, *rank_columns)


def _estimate_task_count(df: DataFrame, n_columns: int) -> int:
    """Estimate the task count from the number of cells to sort. Spark would use shuffle bytes, which greatly understate the work."""
    n_tasks = math.ceil(df.count() * n_columns / RANKED_CELLS_PER_TASK.of(df))
    return max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)


def _rank_whole_groups(melted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_by = [*keys, "column_no"]
    order_by = ["value NULLS LAST"]
    min_plus_max_rank = f"rank() {over(partition_by, order_by)} + count(value) {over(partition_by, order_by)}"
    non_null_count = (
        f"count(value) {over(partition_by, order_by, FULL_PARTITION_FRAME)}"
    )
    return with_columns(
        melted_df, {"_rank": f"try_divide({min_plus_max_rank}, 2 * {non_null_count})"}
    )


def _rank_skewed_groups(
    melted_df: DataFrame, keys: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Rank all columns of the skewed groups with a single distributed sort."""
    strategy = ChunkedGroupStrategy([*keys, "column_no"], ["value", "id"], chunk_rows)
    melted_df = strategy.numbered(melted_df)
    counts_df = aggregate(
        melted_df,
        strategy.keys,
        {"_present": "count(value)", "_missing": "count_if(value IS NULL)"},
    )
    positions_df = lookup_join(
        _with_average_tie_positions(melted_df, strategy), counts_df, strategy.keys
    )
    # Nulls sort first within each group, so subtract their count from the position.
    return with_columns(
        positions_df, {"_rank": "try_divide(_middle + 1 - _missing, _present)"}
    )


def _pivot_ranks(
    melted_df: DataFrame, id_columns: Sequence[str], rank_names: Iterable[str]
) -> DataFrame:
    rank_exprs = {
        name: f"max(_rank) FILTER (WHERE column_no = {i} AND value IS NOT NULL)"
        for i, name in enumerate(rank_names)
    }
    return aggregate(melted_df, id_columns, rank_exprs)


def _with_average_tie_positions(
    numbered_df: DataFrame, strategy: ChunkedGroupStrategy
) -> DataFrame:
    """Add ``_middle``, the average position of all rows in the group with the same value.

    Ties are averaged per chunk, so even a very frequent value is spread across tasks. Only a chunk's
    minimum and maximum can span other chunks; each gets a helper row with its group-wide average.
    """
    numbered_df = with_columns(numbered_df, {"_chunk": strategy.own_chunk})
    chunk_window = f"OVER (PARTITION BY {', '.join(strategy.keys)}, _chunk, value)"
    with_boundaries_df = numbered_df.unionByName(
        _average_boundary_tie_positions(numbered_df, strategy.keys),
        allowMissingColumns=True,
    )
    avg_position_sql = (
        f"coalesce(max(_middle) {chunk_window}, avg({POSITION_COLUMN}) {chunk_window})"
    )
    return with_columns(with_boundaries_df, {"_middle": avg_position_sql}).filter(
        f"{POSITION_COLUMN} IS NOT NULL"
    )


def _average_boundary_tie_positions(
    numbered_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the group-wide average position of each chunk's minimum and maximum value."""
    # Negating the position selects the last row of the minimum value and the first row of the maximum.
    sort_key = f"named_struct('value', value, 'negated', -{POSITION_COLUMN})"
    min_run = f"named_struct('value', min({sort_key}).value, '_from', min({POSITION_COLUMN}), '_to', -min({sort_key}).negated)"
    max_run = f"named_struct('value', max({sort_key}).value, '_from', -max({sort_key}).negated, '_to', max({POSITION_COLUMN}))"
    boundaries_df = aggregate(
        numbered_df, [*keys, "_chunk"], {"_runs": array([min_run, max_run])}
    )
    tie_window = f"OVER (PARTITION BY {', '.join(keys)}, value)"
    avg_position_sql = (
        f"(min(_from) {tie_window} + max(_to) {tie_window}) / 2 AS _middle"
    )
    return boundaries_df.selectExpr(*keys, "_chunk", "inline(_runs)").selectExpr(
        *keys, "_chunk", "value", avg_position_sql
    )

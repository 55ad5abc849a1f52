"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, with_columns
from foreloom.functions.values import array, double
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.sizing import has_small_inputs
from foreloom.scaling.window import GroupWindow
from foreloom.sources.scratch import materialize

_SKETCH_ACCURACY = 10_000
# Three times the sketch's maximum relative rank error.
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n_rows``, ``n_values`` and the named, linearly interpolated quantiles for each group.

    The quantiles ignore nulls. Spark's ``percentile`` buffers a whole group in one task, so it is
    only used for small inputs. Otherwise the first pass bounds each quantile with an approximate
    sketch, and the second counts the values outside the bounds and retains the few inside. The input
    is scanned twice and never sorted.
    """
    values_df = df.selectExpr(*keys, f"double({column}) AS _value")
    if has_small_inputs(values_df):
        return _aggregate_quantiles(
            values_df, keys, "percentile(_value, {})", quantiles
        )

    bound_levels = {}
    for name, level in quantiles.items():
        bound_levels[f"{name}_from"] = max(level - _BRACKET_MARGIN, 0)
        bound_levels[f"{name}_to"] = min(level + _BRACKET_MARGIN, 1)
    sketch_template = f"percentile_approx(_value, {{}}, {_SKETCH_ACCURACY})"
    bounds_df = materialize(
        _aggregate_quantiles(values_df, keys, sketch_template, bound_levels)
    )

    runs_df = _count_runs(
        values_df.filter("_value IS NOT NULL"), bounds_df, keys, list(quantiles)
    )
    window = GroupWindow(keys, ["_lowest"])
    runs_df = window.apply(
        runs_df, {"_start": f"coalesce({window.running('sum', '_length')}, 0)"}
    )
    quantiles_df = aggregate(
        runs_df,
        keys,
        {name: _interpolated_quantile_sql(level) for name, level in quantiles.items()},
    )
    return bounds_df.drop(*bound_levels).join(quantiles_df, list(keys), "left")


def _aggregate_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    sql_template: str,
    levels: Mapping[str, float],
) -> DataFrame:
    quantiles_sql = sql_template.format(array(map(double, levels.values())))
    quantile_exprs = {name: f"{quantiles_sql}[{i}]" for i, name in enumerate(levels)}
    return aggregate(
        values_df,
        keys,
        {"n_rows": "count(*)", "n_values": "count(_value)"} | quantile_exprs,
    )


def _count_runs(
    values_df: DataFrame,
    bounds_df: DataFrame,
    keys: Sequence[str],
    quantile_names: list[str],
) -> DataFrame:
    """Aggregate each group into runs: one per distinct value within the bounds, one per range outside them."""
    in_bounds_sql = " OR ".join(
        f"_value BETWEEN {name}_from AND {name}_to" for name in quantile_names
    )
    run_keys = {
        "_stretch": " + ".join(f"int(_value > {name}_to)" for name in quantile_names),
        "_exact": f"IF({in_bounds_sql}, _value, NULL)",
    }
    keyed_df = with_columns(
        lookup_join(
            values_df, bounds_df, keys, spread_by="_value, spark_partition_id()"
        ),
        run_keys,
    )
    run_aggs = {
        "_lowest": "min(_value)",
        "_highest": "max(_value)",
        "_length": "count(*)",
    }
    return materialize(
        aggregate(keyed_df, [*keys, "n_values", *run_keys], run_aggs).drop(*run_keys)
    )


def _interpolated_quantile_sql(level: float) -> str:
    """Build the SQL aggregate that interpolates the quantile at ``level`` from a group's runs."""
    position = f"({double(level)} * (n_values - 1))"
    lower = _value_at_position_sql(f"floor({position})")
    upper = _value_at_position_sql(f"ceil({position})")
    fraction = f"max({position} - floor({position}))"
    return f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"


def _value_at_position_sql(position: str) -> str:
    run_end = "_start + _length - 1"
    return (
        f"max(CASE WHEN {position} NOT BETWEEN _start AND {run_end} THEN NULL"
        f" WHEN {position} = _start OR _lowest = _highest THEN _lowest"
        f" WHEN {position} = {run_end} THEN _highest"
        " ELSE raise_error('A quantile lies outside the bracket given by its sketch') END)"
    )

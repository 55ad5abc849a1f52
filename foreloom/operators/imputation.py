"""Impute missing features by forward-filling within each series, then falling back to the training median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foreloom.functions.frames import (
    aggregate,
    column_name,
    map_columns,
    melt,
    with_columns,
)
from foreloom.functions.values import double, nan_to_null, quoted
from foreloom.scaling.medians import compute_column_medians
from foreloom.scaling.quantiles import exact_quantiles
from foreloom.scaling.sizing import has_small_inputs
from foreloom.scaling.window import GroupWindow
from foreloom.schema import SERIES_KEYS, SERIES_ORDER


def fill_forward(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    in_order: bool = False,
) -> DataFrame:
    """Forward-fill null and NaN values within each series; leading gaps stay null.

    With ``in_order``, the result is sorted by the keys and by time.
    """
    window = GroupWindow(keys, SERIES_ORDER)
    fill_exprs = {
        name: window.last_present(quoted(name), include_current=True)
        for name in features
    }
    return window.apply(
        map_columns(rows, features, nan_to_null), fill_exprs, in_order=in_order
    )


def fit_medians(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact median (``fill_value``) and missing value count (``n_open``) per ``feature``."""
    if has_small_inputs(rows) or not features:
        medians_df = exact_quantiles(
            melt(rows, [], features, nan_to_null),
            ["column_no"],
            "value",
            {"fill_value": 0.5},
        )
    else:
        medians_df = compute_column_medians(rows, features).withColumnRenamed(
            "median", "fill_value"
        )
    return medians_df.selectExpr(
        f"{column_name(features)} AS feature",
        "fill_value",
        "n_rows - n_values AS n_open",
    )


def estimate_medians(
    rows: DataFrame, features: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Approximate all medians in one pass, with a relative rank error of at most ``1 / accuracy``."""
    agg_exprs = {
        "n_values": "count(value)",
        "estimate": f"percentile_approx(value, 0.5, {accuracy})",
    }
    estimates_df = aggregate(
        melt(rows, [], features, nan_to_null), ["column_no"], agg_exprs
    )
    return estimates_df.selectExpr(f"{column_name(features)} AS feature", *agg_exprs)


def count_nulls(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the null and NaN values per ``feature`` as ``n_open``."""
    counts_df = aggregate(
        melt(rows, [], features, nan_to_null),
        ["column_no"],
        {"n_open": "count_if(value IS NULL)"},
    )
    return counts_df.selectExpr(f"{column_name(features)} AS feature", "n_open")


def fill_with_medians(rows: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Fill nulls using the output of `fit_medians`, inlining each column's median as a literal."""
    fill_values = medians_df.select("feature", "fill_value").dropna().collect()
    return with_columns(
        rows,
        {
            name: f"coalesce({quoted(name)}, {double(value)})"
            for name, value in fill_values
        },
    )

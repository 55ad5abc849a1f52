"""Feature-label correlation, cross-correlation and label autocorrelation for feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, column_name, map_columns, melt
from foreloom.functions.statistics import correlation
from foreloom.functions.values import array, finite
from foreloom.operators.cleaning import non_finite_to_null
from foreloom.operators.series import select_series_columns, series_window
from foreloom.schema import raw_features

# Round to nine decimal places so that floating-point error does not break ties.
_CORRELATION_ORDER = "round(abs(correlation), 9) DESC NULLS LAST"


def correlate_features(train: DataFrame) -> DataFrame:
    """Correlate every raw feature with the label, and rank by absolute correlation within each horizon."""
    features = raw_features(train)
    long_df = melt(
        map_columns(train, ["y_target"], finite),
        ["horizon", "y_target"],
        features,
        finite,
    )
    agg_exprs = {
        "n_pairs": "count(value, y_target)",
        "correlation": correlation("value", "y_target"),
    }
    return aggregate(long_df, ["horizon", "column_no"], agg_exprs).selectExpr(
        "horizon",
        f"{column_name(features)} AS feature",
        *agg_exprs,
        f"IF(correlation IS NULL, NULL, rank() OVER (PARTITION BY horizon ORDER BY {_CORRELATION_ORDER})) AS strength_rank",
    )


def cross_correlate_features(
    train: DataFrame, features: Sequence[str], max_lag: int
) -> DataFrame:
    """Cross-correlate each feature with the label at offsets of up to ``max_lag`` rows in either direction.

    Leading a feature by k rows is equivalent to lagging the label by k rows, so only the label
    needs to be shifted, regardless of the number of features.
    """
    window = series_window()
    labels_expr = array(
        window.earlier("y_target", lag) for lag in range(-max_lag, max_lag + 1)
    )
    df = window.apply(
        non_finite_to_null(select_series_columns(train, ["y_target", *features])),
        {"labels": labels_expr},
    )
    shifted_df = df.selectExpr(
        "horizon", *features, "posexplode(labels) AS (shift_no, label)"
    )
    agg_exprs = {
        "n_pairs": "count(value, label)",
        "correlation": correlation("value", "label"),
    }
    long_df = melt(shifted_df, ["horizon", "shift_no", "label"], features)
    is_strongest = f"row_number() OVER (PARTITION BY horizon, column_no ORDER BY {_CORRELATION_ORDER}, shift_no) = 1"
    return aggregate(
        long_df, ["horizon", "column_no", "shift_no"], agg_exprs
    ).selectExpr(
        "horizon",
        f"{column_name(features)} AS feature",
        f"shift_no - {max_lag} AS rows_ahead",
        *agg_exprs,
        f"correlation IS NOT NULL AND {is_strongest} AS is_best",
    )


def autocorrelate_labels(train: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute within-series label autocorrelation at the given row lags, pooled per horizon and code."""
    window = series_window()
    lags_expr = array(
        f"named_struct('lag_rows', {lag}, 'earlier', {window.earlier('y_target', lag)})"
        for lag in lags
    )
    df = window.apply(
        non_finite_to_null(select_series_columns(train, ["y_target"])),
        {"lags": lags_expr},
    )
    pairs_df = df.selectExpr("horizon", "code", "y_target", "inline(lags)").dropna(
        subset=["y_target", "earlier"]
    )
    agg_exprs = {
        "n_pairs": "count(*)",
        "correlation": correlation("y_target", "earlier"),
    }
    return aggregate(pairs_df, ["horizon", "code", "lag_rows"], agg_exprs)

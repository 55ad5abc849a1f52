"""Window features computed from the preceding rows of each series.

Each feature builder takes a `series_window` and returns SQL expressions keyed by column name, so any
combination of features can be evaluated in one pass::

    series = series_window()
    series.apply(panel, lags(series, {"price": [1, 5]}) | momentum(series, ["price"]))

Offsets count rows, not time steps, and never cross series boundaries. Inputs must be finite or null.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from foreloom.functions.values import finite
from foreloom.scaling.window import GroupWindow
from foreloom.schema import SERIES_KEYS, SERIES_ORDER

# Default feature columns, lags and window sizes.
KEY_FEATURES = ("feature_al", "feature_am", "feature_cg", "feature_by", "mean_al_bp")
EXTRA_FEATURES = ("feature_s",)
SMOOTHED_FEATURES = (*KEY_FEATURES, *EXTRA_FEATURES)
TRACKED_INTERACTIONS = ("d_al_am", "d_cg_by", "d_s_t", "mean_cg_by", "d_al_bp", "wap")
KEY_LAGS = (1, 3, 5, 10, 25)
MINOR_LAG_STEPS = dict.fromkeys(EXTRA_FEATURES, (1, 3, 5)) | dict.fromkeys(
    TRACKED_INTERACTIONS, (1, 3)
)
LAG_STEPS = dict.fromkeys(KEY_FEATURES, KEY_LAGS) | MINOR_LAG_STEPS
ROLLING_SIZES = (5, 10, 20)
EXTRA_ROLLING_SIZES = (5,)
EWM_SPAN = 10

_ROLLING_FUNCTIONS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def series_window() -> GroupWindow:
    """Create a window partitioned by series and ordered by time."""
    return GroupWindow(SERIES_KEYS, SERIES_ORDER)


def select_series_columns(panel: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the series keys, the ordering columns and ``columns``."""
    return panel.select(*SERIES_KEYS, *SERIES_ORDER, *columns)


def lifecycle_columns(series: GroupWindow) -> dict[str, str]:
    """Build expressions for the row's index within its series and the time since the series began."""
    first_ts = series.running("min", "ts_index", include_current=True)
    return {
        "obs_idx": f"int({series.position})",
        "time_since_start": f"int(ts_index) - {first_ts}",
    }


def lags(series: GroupWindow, steps: Mapping[str, Sequence[int]]) -> dict[str, str]:
    """Build lag expressions for each column at the row offsets in ``steps``."""
    return {
        f"{column}_lag{offset}": series.earlier(column, offset)
        for column in steps
        for offset in steps[column]
    }


def differences(
    series: GroupWindow, columns: Iterable[str], rows: int = 1
) -> dict[str, str]:
    """Build expressions for the difference between each column and its lagged value."""
    return {
        f"{column}_diff{rows}": f"{column} - {series.earlier(column, rows)}"
        for column in columns
    }


def relative_changes(
    series: GroupWindow, columns: Iterable[str], rows: int = 1
) -> dict[str, str]:
    """Build expressions for each column's fractional change from its lagged value; null if that value is 0."""
    return {
        f"{column}_pct{rows}": f"try_divide({column}, {series.earlier(column, rows)}) - 1"
        for column in columns
    }


def rolling_columns(
    series: GroupWindow,
    columns: Iterable[str],
    statistics: Sequence[str],
    window_sizes: Sequence[int] = ROLLING_SIZES,
) -> dict[str, str]:
    """Build rolling ``mean``, sample ``std``, ``min`` or ``max`` expressions, excluding the current row."""
    return {
        f"{column}_r{statistic}_{size}": series.trailing(
            _ROLLING_FUNCTIONS[statistic], column, size
        )
        for column in columns
        for size in window_sizes
        for statistic in statistics
    }


def rolling_moments(series: GroupWindow, columns: Iterable[str]) -> dict[str, str]:
    """Build rolling mean and standard deviation expressions; `EXTRA_FEATURES` get only a short-window mean."""
    feature_exprs = {}
    for column in columns:
        if column in EXTRA_FEATURES:
            feature_exprs |= rolling_columns(
                series, [column], ("mean",), EXTRA_ROLLING_SIZES
            )
        else:
            feature_exprs |= rolling_columns(series, [column], ("mean", "std"))
    return feature_exprs


def rolling_extremes(series: GroupWindow, columns: Iterable[str]) -> dict[str, str]:
    """Build rolling minimum and maximum expressions for each default window size."""
    return rolling_columns(series, columns, ("min", "max"))


def exponential_means(
    series: GroupWindow, columns: Iterable[str], span: int = EWM_SPAN
) -> dict[str, str]:
    """Build expressions for the exponentially weighted mean of all preceding values."""
    return {
        f"{column}_ewm{span}": series.exponential_mean(column, span)
        for column in columns
    }


def momentum(
    series: GroupWindow, columns: Iterable[str], rows: int = 5
) -> dict[str, str]:
    """Build expressions for lag 1 minus lag ``rows``, and lag 1 minus the rolling mean over those rows."""
    feature_exprs = {}
    for column in columns:
        lag1_expr = series.earlier(column, 1)
        feature_exprs[f"{column}_mom1{rows}"] = (
            f"{lag1_expr} - {series.earlier(column, rows)}"
        )
        feature_exprs[f"{column}_dev{rows}"] = (
            f"{lag1_expr} - {series.trailing('avg', column, rows)}"
        )
    return feature_exprs


def label_history_columns(
    series: GroupWindow, use_own_label: bool = False
) -> dict[str, str]:
    """Build expressions for label lags, the latest label difference and the expanding mean of prior labels.

    With ``use_own_label``, the difference includes the current row's label, which causes target leakage.
    """
    lag1_expr = series.earlier("y_target", 1)
    diff_expr = (
        f"y_target - {lag1_expr}"
        if use_own_label
        else f"{lag1_expr} - {series.earlier('y_target', 2)}"
    )
    mean_expr = f"{series.running('sum', 'y_target')} / ({series.position} + 1e-9)"
    return {
        "y_lag1": lag1_expr,
        "y_lag3": series.earlier("y_target", 3),
        "y_diff1": diff_expr,
        "y_expand_mean": f"IF({lag1_expr} IS NULL, NULL, {mean_expr})",
    }


def known_label_history(panel: DataFrame) -> DataFrame:
    """Compute point-in-time statistics per ``id`` from the series' labels available at that row's time step.

    A label becomes available ``max(horizon, 1)`` steps after its row. These availability events are
    combined with the rows into one timeline, so running aggregates replace a range join.
    """
    events_expr = f"""inline(array(
        named_struct('moment', bigint(ts_index), 'is_row', true, 'label', double(NULL)),
        named_struct('moment', bigint(ts_index) + greatest(horizon, 1), 'is_row', false,
                     'label', {finite("y_target")})
    ))"""
    timeline_df = panel.selectExpr(*SERIES_KEYS, *SERIES_ORDER, events_expr).filter(
        "is_row OR label IS NOT NULL"
    )
    window = GroupWindow(SERIES_KEYS, ["moment", "is_row", "id"])
    n_known_expr = f"coalesce({window.running('sum', 'int(NOT is_row)')}, 0)"
    history_exprs = {
        "n_known": n_known_expr,
        "y_known_mean": f"try_divide({window.running('sum', 'label')}, {n_known_expr})",
        "y_known_last": window.last_present("label"),
        "label_age": f"int(ts_index) - {window.running('max', 'IF(is_row, NULL, ts_index)')}",
    }
    return (
        window.apply(timeline_df, history_exprs)
        .filter("is_row")
        .select("id", *history_exprs)
    )

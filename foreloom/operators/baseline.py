"""A heuristic baseline forecast for benchmarking trained models."""

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, with_columns
from foreloom.functions.values import finite_or_zero
from foreloom.operators.cleaning import non_finite_to_null, split_by_time
from foreloom.operators.series import select_series_columns, series_window
from foreloom.scaling.lookup import lookup_join
from foreloom.schema import LAST_TRAINING_STEP, OUTCOME_COLUMNS


def forecast_baseline(
    train: DataFrame,
    signal_col: str = "feature_al",
    window_size: int = 20,
    last_training_step: int = LAST_TRAINING_STEP,
) -> DataFrame:
    """Predict validation rows as half the signal's deviation from its rolling mean, plus a mean label.

    The mean label is computed per horizon and code on the training split, falling back to the horizon mean.
    """
    panel = non_finite_to_null(
        select_series_columns(train, [signal_col, *OUTCOME_COLUMNS])
    )
    window = series_window()
    smoothed_df = window.apply(
        panel, {"recent": window.trailing("avg", signal_col, window_size)}
    )
    fit_df, _ = split_by_time(panel, last_training_step)
    _, validation_df = split_by_time(smoothed_df, last_training_step)
    for name, join_keys in {
        "code_level": ["horizon", "code"],
        "horizon_level": ["horizon"],
    }.items():
        validation_df = lookup_join(
            validation_df,
            aggregate(fit_df, join_keys, {name: "avg(y_target)"}),
            join_keys,
        )
    signal, rolling_mean, label_mean = map(
        finite_or_zero, (signal_col, "recent", "coalesce(code_level, horizon_level)")
    )
    return with_columns(
        validation_df, {"prediction": f"({signal} - {rolling_mean}) / 2 + {label_mean}"}
    )

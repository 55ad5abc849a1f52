"""Expanding-window folds for time-series cross-validation.

Each horizon's latest labelled time steps are split into equal blocks, numbered from 1. Fold k validates
on block k and trains on all earlier steps. Steps before the first block have ``fold`` 0 and are used
only for training.
"""

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate, with_columns
from foreloom.functions.values import case_when
from foreloom.functions.windows import PRECEDING_ROWS_FRAME, over
from foreloom.operators.categories import (
    KEYS_AND_OVERALL,
    OVERALL,
    STATISTIC_KEYS,
    explode_categories,
    join_category_values,
)
from foreloom.operators.cleaning import IS_LABELLED
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.sizing import materialize_for_reuse
from foreloom.scaling.window import GroupWindow
from foreloom.schema import CATEGORY_KEYS, CROSS_SECTION_KEYS

N_FOLDS = 5


def fit_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute ``fold`` and ``n_rows`` per labelled time step. Horizons with too few steps are entirely fold 0."""
    steps_df = materialize_for_reuse(
        aggregate(train.filter(IS_LABELLED), CROSS_SECTION_KEYS, {"n_rows": "count(*)"})
    )
    block_sizes_df = aggregate(
        steps_df, ["horizon"], {"block_steps": f"nullif(count(*) div {n_folds + 1}, 0)"}
    )
    descending_window = GroupWindow(["horizon"], ["ts_index"], descending=True)
    fold_expr = (
        f"int(greatest({n_folds} - {descending_window.position} div block_steps, 0))"
    )
    joined_df = lookup_join(steps_df, block_sizes_df, ["horizon"], spread_by="ts_index")
    return descending_window.apply(joined_df, {"fold": fold_expr}).drop("block_steps")


def describe_folds(folds_df: DataFrame) -> DataFrame:
    """Return the time bounds and row counts of each fold in the output of `fit_folds`."""
    agg_exprs = {
        "val_start_ts": "min(ts_index)",
        "val_end_ts": "max(ts_index)",
        "n_val": "sum(n_rows)",
    }
    preceding_window = over(["horizon"], ["fold"], PRECEDING_ROWS_FRAME)
    summary_df = aggregate(folds_df, ["horizon", "fold"], agg_exprs).selectExpr(
        "horizon",
        "fold",
        f"max(val_end_ts) {preceding_window} AS fit_end_ts",
        "val_start_ts",
        "val_end_ts",
        f"sum(n_val) {preceding_window} AS n_fit",
        "n_val",
    )
    return summary_df.filter("fold > 0")


def labelled_rows_by_fold(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Filter to labelled rows and add their ``fold``."""
    return lookup_join(
        train.filter(IS_LABELLED),
        fit_folds(train, n_folds).drop("n_rows"),
        CROSS_SECTION_KEYS,
    )


def with_fold_means(
    df: DataFrame, labelled_df: DataFrame, last_fold: int = N_FOLDS
) -> DataFrame:
    """Join the label means required by `fold_encodings`, for all folds up to ``last_fold``.

    The means for fold k use the rows of ``labelled_df`` before block k. They are computed in one pass
    and stored in separate columns, which avoids duplicating rows per fold.
    """
    folds = range(1, last_fold + 1)
    long_df = explode_categories(
        labelled_df, "horizon", "fold", "y_target", keys=KEYS_AND_OVERALL
    )
    mean_exprs = {
        f"mean_{fold}": f"avg(y_target) FILTER (WHERE fold < {fold})" for fold in folds
    }
    exprs_by_key = {
        key: [f"{name} AS {key}_{name}" for name in mean_exprs]
        for key in KEYS_AND_OVERALL
    }
    return join_category_values(
        df, aggregate(long_df, STATISTIC_KEYS, mean_exprs), exprs_by_key
    )


def fold_encodings(fold: int) -> dict[str, str]:
    """Return one fold's ``<key>_enc`` SQL expressions; unseen categories fall back to its overall mean."""
    return {
        f"{key}_enc": f"coalesce({key}_mean_{fold}, {OVERALL}_mean_{fold})"
        for key in CATEGORY_KEYS
    }


def encode_validation_rows(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Target-encode each validation block using label means from before that block."""
    labelled_df = labelled_rows_by_fold(train, n_folds)
    exprs_by_fold = {fold: fold_encodings(fold) for fold in range(1, n_folds + 1)}
    encodings = {
        name: case_when(
            "fold", {fold: exprs[name] for fold, exprs in exprs_by_fold.items()}
        )
        for name in exprs_by_fold[1]
    }
    validation_df = with_fold_means(
        labelled_df.filter("fold > 0"), labelled_df, n_folds
    )
    return with_columns(validation_df, encodings).select(
        "id", "horizon", "fold", *encodings
    )

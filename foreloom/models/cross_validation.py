"""Walk-forward cross-validation and model stacking on out-of-fold predictions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame

from foreloom.functions.frames import with_columns
from foreloom.functions.values import array, finite_or_zero, is_in
from foreloom.models.boosting import examples, fit
from foreloom.models.parallel import materialize_predictions, run_in_parallel
from foreloom.models.settings import Boosting
from foreloom.operators.blending import fit_ridge, with_blend
from foreloom.operators.cleaning import IS_USABLE, with_feature_array
from foreloom.operators.folds import (
    N_FOLDS,
    fold_encodings,
    labelled_rows_by_fold,
    with_fold_means,
)
from foreloom.schema import HORIZONS, raw_features
from foreloom.sources.scratch import materialize
from foreloom.sources.tables import union_panels

# Test rows form an extra fold after the last one, so their models are trained on all labelled rows.
TEST_FOLD = N_FOLDS + 1


@dataclass(frozen=True)
class EnsembleMember:
    """A base model that is trained for the given horizons and predicts 0 for all others."""

    settings: Boosting
    horizons: Sequence[int] = HORIZONS


def build_default_members(settings: Boosting) -> dict[str, EnsembleMember]:
    """Return the given model plus a short-horizon variant with smaller trees and no feature subsampling."""
    short_horizon_settings = replace(
        settings,
        max_leaves=max(settings.max_leaves // 2, 2),
        feature_fraction=1.0,
        seed=settings.seed + 1,
    )
    return {
        "a": EnsembleMember(settings),
        "b": EnsembleMember(short_horizon_settings, horizons=(1, 3)),
    }


def predict_walk_forward(
    train: DataFrame,
    members: Mapping[str, EnsembleMember],
    test: DataFrame | None = None,
) -> DataFrame:
    """Predict the usable rows of each fold with models trained on all earlier folds.

    Each member adds a prediction column named after it. A fold's models use the raw features plus target
    encodings computed from that fold's training rows. Test rows, if given, are predicted as `TEST_FOLD`.
    """
    horizons = sorted(
        {horizon for member in members.values() for horizon in member.horizons}
    )
    labelled_df = labelled_rows_by_fold(train)
    df, last_fold = labelled_df.filter(IS_USABLE), N_FOLDS
    if test is not None:
        df, last_fold = (
            union_panels(df, with_columns(test, {"fold": str(TEST_FOLD)})),
            TEST_FOLD,
        )
    feature_cols = raw_features(train)
    df = with_feature_array(df.filter(is_in("horizon", horizons)), feature_cols).drop(
        *feature_cols
    )
    df = materialize(with_fold_means(df, labelled_df, last_fold), "horizon", "fold")

    def predict_fold(fold_and_horizon: tuple[int, int]) -> DataFrame:
        fold, horizon = fold_and_horizon
        encodings = array(map(finite_or_zero, fold_encodings(fold).values()))
        encoded_df = with_columns(
            df.filter(f"horizon = {horizon}"),
            {"features": f"concat(features, {encodings})"},
        )
        predictions = encoded_df.filter(f"fold = {fold}")
        with examples(encoded_df.filter(f"fold < {fold}")) as train_examples:
            for name, member in members.items():
                if horizon in member.horizons:
                    predictions = fit(train_examples, member.settings).predict(
                        predictions, name
                    )
                else:
                    predictions = with_columns(predictions, {name: "0d"})
        return predictions.select(
            "id", "horizon", "fold", "y_target", "weight", *members
        )

    tasks_largest_first = product(range(last_fold, 0, -1), horizons)
    return materialize_predictions(
        run_in_parallel(train.sparkSession, predict_fold, tasks_largest_first)
    )


def stack_models(
    train: DataFrame,
    test: DataFrame,
    members: Mapping[str, EnsembleMember],
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge ``blend`` on the members' out-of-fold predictions and apply it to fold and test rows.

    A member ``x`` adds the columns ``pred_x`` and ``coef_x``. ``row_role`` is ``fold`` or ``score``.
    """
    predictions = predict_walk_forward(
        train, {f"pred_{name}": member for name, member in members.items()}, test
    )
    predictions = with_columns(
        predictions, {"row_role": f"IF(fold = {TEST_FOLD}, 'score', 'fold')"}
    )
    coef_to_pred = {f"coef_{name}": f"pred_{name}" for name in members}
    return with_blend(
        predictions,
        fit_ridge(predictions.filter("row_role = 'fold'"), coef_to_pred, l2_penalty),
        coef_to_pred,
    )

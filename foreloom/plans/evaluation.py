"""Jobs for time-series cross-validation and prediction scoring."""

from pyspark.sql import DataFrame, SparkSession

from foreloom.operators import folds, scoring
from foreloom.operators.baseline import forecast_baseline
from foreloom.operators.blending import fit_ridge
from foreloom.plans.job import job
from foreloom.schema import MODEL_PREFIX, get_prediction_columns
from foreloom.sources.tables import read_table


@job
def skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout predictions per horizon and across all rows (``overall``).

    ``skill`` is null if any row is incomplete, while ``skill_complete`` scores only complete rows. For tables
    with other column names, call `scoring.evaluate`, which takes them as parameters.
    """
    return scoring.evaluate(read_table(spark, data_dir, "holdout_predictions"))


@job
def skill_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's skill and its share of the horizon's weight and squared error."""
    return scoring.score_codes(read_table(spark, data_dir, "holdout_predictions"))


@job
def public_private_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a deterministic 25% public / 75% private split of the holdout ids.

    The gap between the two scores indicates how reliable a score on a subset of the data is.
    """
    return scoring.score_leaderboards(
        read_table(spark, data_dir, "holdout_predictions")
    )


@job
def baseline_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baseline forecast on the validation period as a benchmark for models.

    See `forecast_baseline` for the forecast formula.
    """
    forecast_df = forecast_baseline(read_table(spark, data_dir, "panel_train"))
    return scoring.score_by_scope(
        forecast_df.filter(scoring.HAS_OUTCOME), {"skill": "prediction"}
    )


@job
def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out five folds per horizon, each validating on a block of time and fitting on all before it.

    Blocks hold equally many labelled time steps. A horizon with fewer than six steps has no folds.
    """
    return folds.describe_folds(
        folds.fit_folds(read_table(spark, data_dir, "panel_train"))
    )


@job
def fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each fold's validation rows with per-category label means from its training period.

    Unseen categories fall back to the mean of all the fold's training labels.
    """
    return folds.encode_validation_rows(read_table(spark, data_dir, "panel_train"))


@job
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank existing models and their unweighted average by out-of-fold skill, per horizon and overall.

    A missing prediction counts as 0, so that all models are evaluated on the same rows.
    """
    predictions_df, train_df = _read_out_of_fold_tables(spark, data_dir)
    return scoring.compare_models(
        predictions_df, train_df, get_prediction_columns(predictions_df)
    )


@job
def skill_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score existing models per fold, with the mean and standard deviation across folds.

    This shows whether a good average score is driven by a single period.
    """
    predictions_df, train_df = _read_out_of_fold_tables(spark, data_dir)
    return scoring.score_folds(
        predictions_df, train_df, get_prediction_columns(predictions_df)
    )


@job
def ridge_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stacking weights by regressing the label on existing models' out-of-fold predictions.

    Each horizon gets its own unweighted ridge regression with a penalty of 1; see `fit_ridge`.
    """
    predictions_df, train_df = _read_out_of_fold_tables(spark, data_dir)
    coef_to_column = {
        f"coef_{name.removeprefix(MODEL_PREFIX)}": name
        for name in get_prediction_columns(predictions_df)
    }
    return fit_ridge(
        train_df.select("id", "horizon", "y_target").join(predictions_df, "id"),
        coef_to_column,
    )


def _read_out_of_fold_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "oof_predictions"), read_table(
        spark, data_dir, "panel_train"
    )

"""Streaming jobs that process all available input and return the stored result.

Rerunning a job with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from foreloom.models.serving import fit_served_models, save_models
from foreloom.models.settings import Boosting
from foreloom.plans.job import job
from foreloom.plans.results import listed_features
from foreloom.schema import KEY_COLUMNS, OUTCOME_COLUMNS
from foreloom.sources.folders import Folder
from foreloom.sources.scratch import resolve_output_folder
from foreloom.sources.tables import get_panel_paths, read_table, get_table_path
from foreloom.streaming import forecasts, statistics, updates
from foreloom.streaming.running import AVAILABLE_NOW, Pace
from foreloom.streaming.series_state import maintain_series_state


@job
def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest valid version of each id from the update feed, along with its version count.

    Stale or redelivered versions do not overwrite the current record.
    """
    updates_path = get_table_path(data_dir, "panel_updates")
    panel_df = updates.upsert_panel_updates(
        spark, updates_path, resolve_output_folder(spark, output_dir), pace
    )
    return panel_df.selectExpr(
        *KEY_COLUMNS,
        listed_features(panel_df),
        *OUTCOME_COLUMNS,
        "update_id",
        "n_versions",
    )


@job
def stream_label_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the prediction and label streams on id and record each model's error.

    Either side may arrive first, and each label revision produces a separate row.
    """
    predictions_path = get_table_path(data_dir, "oof_predictions")
    updates_path = get_table_path(data_dir, "panel_updates")
    return updates.join_label_stream(
        spark,
        predictions_path,
        updates_path,
        resolve_output_folder(spark, output_dir),
        pace,
    )


@job
def stream_skill_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor model degradation with skill scores per horizon, both per block of 50 time steps and cumulative.

    Redelivered rows are deduplicated.
    """
    holdout_path = get_table_path(data_dir, "holdout_predictions")
    return statistics.maintain_skill_scores(
        spark, holdout_path, resolve_output_folder(spark, output_dir), pace
    )


@job
def stream_target_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each category's relative frequency, label mean and standard deviation as training rows arrive."""
    train_path = get_table_path(data_dir, "panel_train")
    return statistics.maintain_category_statistics(
        spark, train_path, resolve_output_folder(spark, output_dir), pace
    )


@job
def stream_cross_section_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the mean and standard deviation of key features per horizon and time step, for use in z-scores.

    Late-arriving rows update the statistics for their time step.
    """
    test_path = get_table_path(data_dir, "panel_test")
    return statistics.maintain_cross_section_statistics(
        spark, test_path, resolve_output_folder(spark, output_dir), pace
    )


@job
def stream_series_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the lags and moving averages of ``feature_al`` needed for the next row of each series.

    State is initialized from the training panel and updated from the test panel. Late rows are inserted in time order.
    """
    return maintain_series_state(
        spark,
        *get_panel_paths(data_dir),
        resolve_output_folder(spark, output_dir),
        pace,
    )


@job
def stream_postprocess_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Calibrate incoming raw forecasts and append them to the prediction file.

    Scale factors and clipping bounds are fitted on the first run and then reused. Rows with a missing
    prediction or an unknown test id are quarantined.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    calibration_path = f"{output_dir}/calibration"
    if not Folder(spark, calibration_path).exists():
        holdout_df = read_table(spark, data_dir, "holdout_predictions")
        forecasts.save_calibration(
            holdout_df, read_table(spark, data_dir, "panel_train"), calibration_path
        )
    predictions_path = get_table_path(data_dir, "raw_predictions")
    test_path = get_table_path(data_dir, "panel_test")
    return forecasts.stream_calibrated_forecasts(
        spark, predictions_path, test_path, calibration_path, output_dir, pace
    )


@job
def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Score incoming test rows with one saved model per horizon.

    The first run fits the models on the raw features and saves them with their clipping bounds. Later
    runs load the saved models.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    models_path = f"{output_dir}/models"
    if not Folder(spark, models_path).exists():
        save_models(
            spark,
            fit_served_models(read_table(spark, data_dir, "panel_train"), settings),
            models_path,
        )
    return forecasts.stream_model_predictions(
        spark, get_table_path(data_dir, "panel_test"), models_path, output_dir, pace
    )

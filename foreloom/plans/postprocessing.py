"""Jobs that calibrate, clip, export and validate predictions without training a model."""

from pyspark.sql import DataFrame, SparkSession

from foreloom.operators import calibration
from foreloom.operators.clipping import fit_clip_bounds, report_clipping, with_clipped
from foreloom.operators.submissions import (
    check_prediction_file,
    check_submissions,
    summarise_predictions,
)
from foreloom.plans.job import job
from foreloom.sources import prediction_files
from foreloom.sources.scratch import resolve_output_folder
from foreloom.sources.tables import read_panels, read_table, store_table


@job
def best_scale_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the scale factor (0.90 to 1.40) that maximises holdout skill for each horizon.

    Regularised models tend to shrink predictions towards 0, and a single factor corrects much of that bias.
    """
    scales = calibration.fit_horizon_scales(
        read_table(spark, data_dir, "holdout_predictions")
    )
    return scales.by_horizon.select("horizon", "n_rows", "scale", "skill")


@job
def best_scale_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the scale factor that maximises holdout skill for each code and horizon.

    Codes with fewer than 30 holdout rows have too little data and fall back to the horizon's factor.
    """
    scales = calibration.fit_code_scales(
        read_table(spark, data_dir, "holdout_predictions")
    )
    return scales.by_code.select(
        "horizon", "code", "n_rows", "own_scale", "scale", "skill"
    )


@job
def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout skill with no scaling, per-horizon scaling and per-code scaling.

    The scale factors are evaluated in-sample; see `calibration_forward_check` for an out-of-sample check.
    """
    return calibration.report_scaling(
        read_table(spark, data_dir, "holdout_predictions")
    )


@job
def calibration_forward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scale factors on the first half of the holdout period and evaluate them on the second half.

    Overfitting shows up as a drop in skill.
    """
    return calibration.check_scales_forward(
        read_table(spark, data_dir, "holdout_predictions")
    )


@job
def linear_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate raw predictions with a weighted linear regression fitted per horizon on the holdout.

    Predictions pass through unchanged if the holdout cannot determine a fit. Non-finite values become null.
    """
    calibrator = calibration.fit_lines(
        read_table(spark, data_dir, "holdout_predictions")
    )
    calibrated = calibrator.apply(read_table(spark, data_dir, "raw_predictions"))
    return calibrated.select("id", "horizon", "slope", "intercept", "calibrated")


@job
def percentile_clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each horizon's exact clipping bounds and the number of raw predictions outside them.

    The bounds are the 0.5th and 99.5th percentiles of the finite training labels.
    """
    bounds = fit_clip_bounds(read_table(spark, data_dir, "panel_train"))
    return report_clipping(read_table(spark, data_dir, "raw_predictions"), bounds)


@job
def postprocess_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file from saved raw predictions, allowing recalibration without retraining.

    Each prediction is scaled by its code's factor (falling back to the horizon's factor, then to 1) and
    clipped. Infinite values are clipped to the bounds, while null and NaN remain missing.
    """
    train, test = read_panels(spark, data_dir)
    code_lookup = test.select("id", "code").unionByName(train.select("id", "code"))
    raw_predictions = read_table(spark, data_dir, "raw_predictions").join(
        code_lookup, "id", "left"
    )
    scales = calibration.fit_code_scales(
        read_table(spark, data_dir, "holdout_predictions")
    )
    postprocessed = _export_predictions(
        scales.apply(raw_predictions), train, resolve_output_folder(spark, output_dir)
    )
    return postprocessed.select("id", "horizon", "code", "scale", "prediction")


@job
def postprocess_by_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export raw predictions to CSV, then build the prediction file from that CSV.

    Uses one scale factor per horizon from the coarse grid. The raw CSV lets others rerun postprocessing.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    raw_file = prediction_files.write_raw_predictions(
        read_table(spark, data_dir, "raw_predictions"),
        f"{output_dir}/{prediction_files.RAW_PREDICTION_FILE_NAME}",
    )
    scales = calibration.fit_horizon_scales(
        read_table(spark, data_dir, "holdout_predictions"), calibration.COARSE_GRID
    )
    scaled = scales.apply(prediction_files.read_raw_predictions(spark, raw_file))
    postprocessed = _export_predictions(
        scaled, read_table(spark, data_dir, "panel_train"), output_dir
    )
    return postprocessed.select("id", "horizon", "scale", "prediction")


@job
def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each submission covers the test panel exactly, with a prediction for every id.

    Returns a count per error type. Duplicate ids and infinite values are reported but do not fail validation.
    """
    submissions = read_table(spark, data_dir, "submissions")
    return check_submissions(
        submissions, read_table(spark, data_dir, "panel_test")
    ).drop("faults")


@job
def prediction_file_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file from the raw predictions, then validate it on disk and list any errors.

    Unlike `validate_submissions`, this checks the actual header and catches ids altered by serialisation.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    postprocess_predictions(spark, data_dir, output_dir)
    path = f"{output_dir}/{prediction_files.PREDICTION_FILE_NAME}"
    return check_prediction_file(path, read_table(spark, data_dir, "panel_test")).drop(
        "file_name"
    )


@job
def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each submission with its row count and the min, max and mean of its finite predictions."""
    return summarise_predictions(read_table(spark, data_dir, "submissions"))


def _export_predictions(
    scaled: DataFrame, train: DataFrame, output_dir: str
) -> DataFrame:
    """Clip the predictions, store them with their intermediate columns and write the prediction file."""
    postprocessed = store_table(
        with_clipped(scaled, fit_clip_bounds(train), "calibrated"),
        f"{output_dir}/postprocessed",
    )
    prediction_files.write_predictions(
        postprocessed, f"{output_dir}/{prediction_files.PREDICTION_FILE_NAME}"
    )
    return postprocessed

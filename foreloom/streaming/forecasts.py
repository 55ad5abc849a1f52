"""Streaming jobs that produce final forecasts from incoming panel rows or raw forecasts."""

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import with_columns
from foreloom.models.serving import load_models, score_panel
from foreloom.operators.calibration import Scales, fit_code_scales
from foreloom.operators.clipping import fit_clip_bounds, with_clipped
from foreloom.scaling.sizing import broadcast_if_fits
from foreloom.sources.bucketed_table import BucketedTable
from foreloom.sources.folders import publishing
from foreloom.sources.prediction_files import PREDICTION_FILE_NAME, write_predictions
from foreloom.sources.tables import store_table
from foreloom.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    for_each_batch,
    read_stream,
    run_stream,
)

_REJECTION_REASON = """CASE
    WHEN code IS NULL THEN 'unknown_id'
    WHEN pred_raw IS NULL OR isnan(pred_raw) THEN 'missing_prediction'
END"""


def save_calibration(holdout: DataFrame, train: DataFrame, path: str) -> None:
    """Fit and save the scales and clipping bounds used by `stream_calibrated_forecasts`."""
    scales = fit_code_scales(holdout)
    with publishing(train.sparkSession, path) as staging_path:
        scales.by_horizon.write.parquet(f"{staging_path}/horizon_scales")
        scales.by_code.write.parquet(f"{staging_path}/code_scales")
        fit_clip_bounds(train).write.parquet(f"{staging_path}/clip_bounds")


def stream_calibrated_forecasts(
    spark: SparkSession,
    raw_path: str,
    test_path: str,
    calibration_path: str,
    output_dir: str,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Scale and clip raw forecasts, and write them to the ``forecasts`` table and the prediction file.

    Rows with a missing prediction or an id absent from the test panel go to ``rejected_forecasts``.
    Every output is partitioned by micro-batch, and a replayed batch overwrites its own partition.
    """
    scales = Scales(
        *(
            spark.read.parquet(f"{calibration_path}/{name}")
            for name in ("horizon_scales", "code_scales")
        )
    )
    bounds = spark.read.parquet(f"{calibration_path}/clip_bounds")
    code_index = _index_codes(spark, test_path, f"{output_dir}/_index/codes")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Semi-join on the batch's ids first to avoid shuffling entire buckets.
        matched_codes = code_index.read(code_index.buckets_of(batch)).join(
            broadcast_if_fits(batch.select("id")), "id", "left_semi"
        )
        validated = with_columns(
            matched_codes.join(batch, "id", "right"), {"reason": _REJECTION_REASON}
        ).persist()
        try:
            accepted = with_clipped(
                scales.apply(validated.filter("reason IS NULL")), bounds, "calibrated"
            )
            forecasts = accepted.select("id", "horizon", "code", "scale", "prediction")
            stored_forecasts = store_table(
                forecasts, f"{output_dir}/forecasts/batch={batch_id}"
            )
            write_predictions(
                stored_forecasts,
                f"{output_dir}/{PREDICTION_FILE_NAME}/batch={batch_id}",
            )
            store_table(
                validated.filter("reason IS NOT NULL"),
                f"{output_dir}/rejected_forecasts/batch={batch_id}",
            )
        finally:
            validated.unpersist()

    writer = for_each_batch(read_stream(spark, raw_path, trigger), process_batch)
    run_stream(spark, writer, f"{output_dir}/forecasts", trigger)
    return spark.read.parquet(f"{output_dir}/forecasts").drop("batch")


def stream_model_predictions(
    spark: SparkSession,
    panel_path: str,
    models_path: str,
    output_dir: str,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming panel rows with saved models and append the results to ``model_forecasts``."""
    forecasts = score_panel(
        read_stream(spark, panel_path, trigger), load_models(spark, models_path)
    )
    return append_stream(forecasts, f"{output_dir}/model_forecasts", trigger)


def _index_codes(spark: SparkSession, test_path: str, index_path: str) -> BucketedTable:
    """Incrementally build a bucketed index from test id to code, skipping files processed by earlier runs."""
    code_index = BucketedTable(spark, index_path, ["id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            code_index.create(batch)
        else:
            code_index.append(batch, batch_id)

    run_stream(
        spark,
        for_each_batch(read_stream(spark, test_path).select("id", "code"), write_batch),
        index_path,
        AVAILABLE_NOW,
    )
    return code_index

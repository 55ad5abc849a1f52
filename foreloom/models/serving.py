"""Train, save and load per-horizon models for batch and streaming inference."""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from foreloom.functions.frames import create_from_records, with_columns
from foreloom.functions.values import case_when, clipped, double, is_in
from foreloom.models.boosting import Booster, examples, fit
from foreloom.models.inputs import from_raw_features
from foreloom.models.parallel import run_in_parallel
from foreloom.models.settings import Boosting
from foreloom.operators.cleaning import with_feature_array
from foreloom.operators.clipping import fit_clip_bounds
from foreloom.schema import HORIZONS
from foreloom.sources.folders import publishing

_INDEX_SCHEMA = "horizon int, rounds int, has_trees boolean, features array<string>, clip_lo double, clip_hi double"


@dataclass(frozen=True)
class ServedModel:
    """A model for one horizon, with its input feature names and prediction clipping bounds."""

    horizon: int
    booster: Booster
    features: list[str]
    clip_lo: float | None = None
    clip_hi: float | None = None


def fit_served_models(
    train: DataFrame, settings: Boosting, horizons: tuple[int, ...] = HORIZONS
) -> list[ServedModel]:
    """Fit each horizon's model on the raw features of all its usable rows."""
    data = from_raw_features(train, horizons)
    fitted_bounds = fit_clip_bounds(train.filter(is_in("horizon", horizons))).collect()
    clip_bounds = {row.horizon: (row.clip_lo, row.clip_hi) for row in fitted_bounds}

    def fit_horizon(horizon: int) -> ServedModel:
        with examples(data.rows.filter(f"horizon = {horizon}")) as train_examples:
            return ServedModel(
                horizon,
                fit(train_examples, settings),
                data.names,
                *clip_bounds.get(horizon, ()),
            )

    return run_in_parallel(train.sparkSession, fit_horizon, horizons)


def score_panel(panel: DataFrame, models: list[ServedModel]) -> DataFrame:
    """Score a batch or streaming DataFrame, dropping rows whose horizon has no model.

    The panel is scanned once. Spark inlines each model call into its branch of the CASE expression
    on horizon, so each row is evaluated only by its own model.
    """
    df = panel.filter(is_in("horizon", (model.horizon for model in models)))
    for i, model in enumerate(models):
        df = model.booster.predict(
            with_feature_array(df, model.features), f"_model{i}"
        ).drop("features")
    output_exprs = {
        "pred_raw": case_when(
            "horizon", {model.horizon: f"_model{i}" for i, model in enumerate(models)}
        ),
        "clip_lo": case_when(
            "horizon", {model.horizon: double(model.clip_lo) for model in models}
        ),
        "clip_hi": case_when(
            "horizon", {model.horizon: double(model.clip_hi) for model in models}
        ),
    }
    forecast_df = with_columns(df, output_exprs).select("id", "horizon", *output_exprs)
    return with_columns(
        forecast_df, {"prediction": clipped("pred_raw", "clip_lo", "clip_hi")}
    )


def save_models(spark: SparkSession, models: list[ServedModel], path: str) -> None:
    """Save the models with an index of features and clipping bounds, overwriting any existing models."""
    tree_models = [model for model in models if model.booster.model is not None]
    index_records = [
        (
            model.horizon,
            model.booster.rounds,
            model in tree_models,
            model.features,
            model.clip_lo,
            model.clip_hi,
        )
        for model in models
    ]
    with publishing(spark, path) as staging_dir:
        create_from_records(spark, index_records, _INDEX_SCHEMA).write.parquet(
            f"{staging_dir}/index"
        )
        run_in_parallel(
            spark,
            lambda model: model.booster.model.save(
                f"{staging_dir}/horizon_{model.horizon}"
            ),
            tree_models,
        )


def load_models(spark: SparkSession, path: str) -> list[ServedModel]:
    """Load the models saved by `save_models`."""

    def load_model(row: Row) -> ServedModel:
        model = (
            GBTRegressionModel.load(f"{path}/horizon_{row.horizon}")
            if row.has_trees
            else None
        )
        return ServedModel(
            row.horizon,
            Booster(model, row.rounds),
            row.features,
            row.clip_lo,
            row.clip_hi,
        )

    return run_in_parallel(
        spark,
        load_model,
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index").collect(),
    )

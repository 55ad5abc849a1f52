"""Forecast pipeline that selects key features by correlation and trains on their history plus the raw features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import with_columns
from foreloom.functions.values import (
    array,
    case_when,
    transform_array,
    finite,
    finite_or_zero,
    text,
)
from foreloom.models.boosting import examples, fit
from foreloom.models.forecast import (
    Forecast,
    publish_report,
    require_usable_rows,
    with_final_predictions,
)
from foreloom.models.parallel import materialize_predictions, run_in_parallel
from foreloom.models.settings import Boosting
from foreloom.operators import series
from foreloom.operators.cleaning import IS_USABLE, split_by_time
from foreloom.operators.correlations import correlate_features
from foreloom.operators.feature_set import FeatureSet
from foreloom.operators.scoring import score_by_scope
from foreloom.operators.submissions import check_prediction_file
from foreloom.operators.weighting import RECENCY_FACTOR, with_recency_weights
from foreloom.schema import CATEGORY_KEYS, HORIZONS, PanelColumns, raw_features
from foreloom.session import releasing_shuffles, tuned
from foreloom.sources.prediction_files import PREDICTION_FILE_NAME, write_predictions
from foreloom.sources.scratch import materialize, scratch_scope
from foreloom.sources.tables import read_mapped_panels, union_panels, store_table


@dataclass(frozen=True)
class ScreeningConfig:
    """Configuration for a forecast with feature screening.

    Attributes:
        cut: The last time step used for feature selection and for training the validation model.
        lags: Lag offsets for the key features, in rows.
        windows: Window sizes for the rolling mean and standard deviation, in preceding rows.
        n_key_features: The number of features to select per horizon, ranked by correlation with the label.
        key_features: Raw features to use for every horizon, overriding automatic selection.
        recency_factor: How much the newest row's weight multiplier exceeds the oldest's in the final fit.
        boosting: Gradient boosting hyperparameters shared by all models.
        horizons: The horizons to forecast.
        columns: Names of the id, series, time, label and weight columns in the input panels.
    """

    cut: int = 3000
    lags: tuple[int, ...] = (1, 2, 3)
    windows: tuple[int, ...] = (3, 5)
    n_key_features: int = 5
    key_features: tuple[str, ...] | None = None
    recency_factor: float = RECENCY_FACTOR
    boosting: Boosting = Boosting()
    horizons: tuple[int, ...] = HORIZONS
    columns: PanelColumns = PanelColumns()

    def __post_init__(self):
        if min((*self.lags, *self.windows), default=1) < 1:
            raise ValueError("Lags and windows must be at least 1 row")


def run_screened_forecast(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    config: ScreeningConfig = ScreeningConfig(),
) -> Forecast:
    """Forecast from two Parquet panels and write the forecast table, prediction file, file check and report."""
    train, test = read_mapped_panels(
        spark, train_path, test_path, config.columns, config.horizons
    )
    require_usable_rows(train, config.horizons, config.cut, validating=False)
    with scratch_scope(spark), tuned(spark):
        key_features = select_key_features(train, config)
        features_df = with_history_features(
            union_panels(train, test), key_features, config
        )
        with releasing_shuffles(spark):
            input_df = materialize(
                features_df.drop(*CATEGORY_KEYS, "history"), "horizon"
            )
        input_df = with_columns(
            input_df,
            {
                "history": f"slice(features, {len(raw_features(train)) + 1}, size(features))"
            },
        )
        forecast_df = with_final_predictions(
            _compute_raw_forecasts(input_df, config), train, "pred_raw"
        )
        output_df = store_table(
            with_columns(
                forecast_df, {"key_features": _feature_names_sql(key_features)}
            ),
            f"{output_dir}/forecast",
        )
    prediction_file = write_predictions(
        output_df.filter("row_role = 'score'"), f"{output_dir}/{PREDICTION_FILE_NAME}"
    )
    publish_report(
        check_prediction_file(prediction_file, test), output_dir, "file_check"
    )
    scores_df = score_by_scope(
        output_df.filter("row_role = 'validation'"), {"skill": "prediction"}
    )
    report_df = with_columns(
        scores_df,
        {"key_features": _feature_names_sql(key_features, "try_cast(scope AS int)")},
    )
    return Forecast(output_df, publish_report(report_df, output_dir), prediction_file)


def select_key_features(
    train: DataFrame, config: ScreeningConfig
) -> dict[int, list[str]]:
    """Return each horizon's key features, strongest label correlation first, with ties broken by name."""
    if config.key_features is not None:
        if unknown := set(config.key_features) - set(raw_features(train)):
            raise ValueError(
                f"The training panel has no raw features {sorted(unknown)}"
            )
        return {horizon: list(config.key_features) for horizon in config.horizons}
    ranked_df = correlate_features(split_by_time(train, config.cut)[0]).filter(
        f"strength_rank <= {config.n_key_features}"
    )
    top_features = sorted(
        ranked_df.select("strength_rank", "feature", "horizon").collect()
    )
    return {
        horizon: [row.feature for row in top_features if row.horizon == horizon][
            : config.n_key_features
        ]
        for horizon in config.horizons
    }


def with_history_features(
    panel: DataFrame, key_features: Mapping[int, Sequence[str]], config: ScreeningConfig
) -> DataFrame:
    """Add a ``history`` array of key feature lags and rolling statistics, and append it to ``features``.

    The statistics are the mean and standard deviation. Windows run over shared columns holding the nth
    key feature of each row's horizon, so the number of window expressions does not grow with the horizons.
    """
    feature_set = FeatureSet.pack(panel, raw_features(panel))
    key_feature_exprs = {
        f"_key{n}": case_when(
            "horizon",
            {
                h: finite(feature_set.element(names[n]))
                for h, names in key_features.items()
                if names[n:]
            },
        )
        for n in range(max(map(len, key_features.values())))
    }
    window, window_exprs = series.series_window(), []
    for column in key_feature_exprs:
        window_exprs += [window.earlier(column, lag) for lag in config.lags]
        window_exprs += [
            window.trailing(agg, column, size)
            for agg in ("avg", "stddev_samp")
            for size in config.windows
        ]
    n_per_feature = len(config.lags) + 2 * len(config.windows)
    length_expr = case_when(
        "horizon",
        {
            horizon: str(len(names) * n_per_feature)
            for horizon, names in key_features.items()
        },
    )
    history_expr = transform_array(
        f"slice(CAST({array(window_exprs)} AS array<double>), 1, {length_expr})",
        finite_or_zero,
    )
    df = window.apply(
        with_columns(feature_set.rows, key_feature_exprs), {"history": history_expr}
    ).drop(*key_feature_exprs)
    return with_columns(
        df,
        {"features": f"concat({transform_array('features', finite_or_zero)}, history)"},
    )


def _feature_names_sql(
    key_features: Mapping[int, Sequence[str]], horizon_expr: str = "horizon"
) -> str:
    return f"CAST({case_when(horizon_expr, {h: array(map(text, names)) for h, names in key_features.items()})} AS array<string>)"


def _compute_raw_forecasts(input_df: DataFrame, config: ScreeningConfig) -> DataFrame:
    def fit_and_predict(task: tuple[int, str]) -> DataFrame:
        horizon, role = task
        df = input_df.filter(f"horizon = {horizon}")
        if role == "validation":
            train_df, holdout_df = split_by_time(df.filter(IS_USABLE), config.cut)
        else:
            train_df = with_columns(
                with_recency_weights(df, df, config.recency_factor),
                {"weight": "fit_weight"},
            )
            holdout_df = df.filter("panel = 'test'")
        with examples(train_df) as train_examples:
            predictions_df = fit(train_examples, config.boosting).predict(
                holdout_df, "pred_raw"
            )
        columns = ("id", "horizon", "y_target", "weight", "history", "pred_raw")
        return predictions_df.selectExpr(*columns, f"'{role}' AS row_role")

    tasks = [
        (horizon, role)
        for horizon in config.horizons
        for role in ("score", "validation")
    ]
    return materialize_predictions(
        run_in_parallel(input_df.sparkSession, fit_and_predict, tasks)
    )

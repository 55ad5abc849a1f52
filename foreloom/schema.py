"""Column roles and schema validation for panel data.

A panel holds many time series in one long table. A *series* is the rows that share the category
keys and a horizon; a *cross-section* is the rows that share a horizon and a time step.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from foreloom.functions.values import array, quoted

CATEGORY_KEYS = ("code", "sub_code", "sub_category")
KEY_COLUMNS = ("id", *CATEGORY_KEYS, "horizon", "ts_index")
OUTCOME_COLUMNS = ("y_target", "weight")
RAW_FEATURE_PREFIX = "feature_"
MODEL_PREFIX = "pred_"

# Horizon comes first, so rows sorted for a series window can be written partitioned by horizon without another sort.
SERIES_KEYS = ("horizon", *CATEGORY_KEYS)
SERIES_ORDER = ("ts_index", "id")
CROSS_SECTION_KEYS = ("horizon", "ts_index")

HORIZONS = (1, 3, 10, 25)
LAST_TRAINING_STEP = 3500

# Required columns for each input table. Feature and model prediction columns are identified by prefix.
REQUIRED_COLUMNS = {
    "panel_train": (*KEY_COLUMNS, *OUTCOME_COLUMNS),
    "panel_test": KEY_COLUMNS,
    "panel_updates": ("update_id", "updated_at", *KEY_COLUMNS, *OUTCOME_COLUMNS),
    "holdout_predictions": (
        "id",
        "code",
        "horizon",
        "ts_index",
        *OUTCOME_COLUMNS,
        "prediction",
    ),
    "oof_predictions": ("id",),
    "raw_predictions": ("id", "pred_raw", "horizon"),
    "submissions": ("file_name", "id", "prediction"),
}


@dataclass(frozen=True)
class PanelColumns:
    """Maps each column role to its name in the caller's panel. ``series`` may list any number of columns."""

    id: str = "id"
    series: tuple[str, ...] = CATEGORY_KEYS
    horizon: str = "horizon"
    time: str = "ts_index"
    label: str = "y_target"
    weight: str = "weight"

    def standardise(self, panel: DataFrame) -> DataFrame:
        """Select the mapped columns, renamed to the library's standard names, plus the raw features.

        The first series column becomes ``code``, and any after the second are combined into ``sub_category``.
        """
        column_mapping = {
            "id": self.id,
            **dict(zip(CATEGORY_KEYS, self.series)),
            "horizon": self.horizon,
        }
        column_mapping |= {
            "ts_index": self.time,
            "y_target": self.label,
            "weight": self.weight,
        }
        exprs = {
            role: quoted(name)
            for role, name in column_mapping.items()
            if name in panel.columns
        }
        exprs |= {key: f"string({exprs[key]})" for key in CATEGORY_KEYS if key in exprs}
        exprs |= dict.fromkeys(CATEGORY_KEYS[len(self.series) :], "''")
        if len(self.series) > len(CATEGORY_KEYS):
            exprs["sub_category"] = (
                f"to_json({array(f'string({quoted(name)})' for name in self.series[2:])})"
            )
        features = (
            quoted(name)
            for name in raw_features(panel)
            if name not in (*column_mapping.values(), *self.series)
        )
        return panel.selectExpr(
            *(f"{sql} AS {role}" for role, sql in exprs.items()), *features
        )


def validate_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``ValueError`` listing all missing columns and type mismatches."""
    errors = [
        f"{name} is absent"
        for name in REQUIRED_COLUMNS[table_name]
        if name not in df.columns
    ]
    for field in df.schema:
        if not isinstance(field.dataType, _get_expected_type(field.name)):
            errors.append(f"{field.name} cannot be {field.dataType.simpleString()}")
    if errors:
        raise ValueError(f"Not a valid {table_name} table: {'; '.join(errors)}")
    return df


def raw_features(panel: DataFrame) -> list[str]:
    """Return the raw feature column names in schema order."""
    return [name for name in panel.columns if name.startswith(RAW_FEATURE_PREFIX)]


def get_feature_and_key_columns(panel: DataFrame) -> list[str]:
    """Return the names of all feature, category key, horizon and time step columns."""
    return [
        name for name in panel.columns if name not in ("id", "panel", *OUTCOME_COLUMNS)
    ]


def get_feature_columns(panel: DataFrame) -> list[str]:
    """Return the model input column names: raw and derived features, excluding keys."""
    return [
        name for name in get_feature_and_key_columns(panel) if name not in KEY_COLUMNS
    ]


def get_prediction_columns(predictions: DataFrame) -> list[str]:
    """Return the per-model prediction column names of a wide predictions table."""
    return [name for name in predictions.columns if name.startswith(MODEL_PREFIX)]


def _get_expected_type(column: str) -> type[DataType]:
    if column in CATEGORY_KEYS:
        return StringType
    if column in CROSS_SECTION_KEYS:
        return IntegralType
    is_numeric = column in (*OUTCOME_COLUMNS, "prediction") or column.startswith(
        (RAW_FEATURE_PREFIX, MODEL_PREFIX)
    )
    return NumericType if is_numeric else DataType

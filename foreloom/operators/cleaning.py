"""Missing value handling and assignment of rows to training, validation and scoring splits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from foreloom.functions.frames import map_columns, with_columns
from foreloom.functions.values import (
    double_array,
    transform_array,
    finite,
    finite_or_zero,
    is_finite,
    nan_to_null,
)
from foreloom.schema import LAST_TRAINING_STEP, OUTCOME_COLUMNS, raw_features

IS_LABELLED = is_finite("y_target")
# Training and validation require a finite label and a finite, non-negative weight.
IS_USABLE = f"({is_finite('y_target', 'weight')} AND weight >= 0)"


def get_floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, preserving infinities."""
    return map_columns(df, get_floating_columns(df), nan_to_null)


def non_finite_to_null(panel: DataFrame) -> DataFrame:
    """Replace NaN and infinite raw features, labels and weights with null."""
    return map_columns(panel, [*raw_features(panel), *OUTCOME_COLUMNS], finite)


def zero_fill(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite feature values with 0."""
    return map_columns(df, features, finite_or_zero)


def add_missing_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add any missing feature columns, filled with 0."""
    return with_columns(df, {name: "0d" for name in features if name not in df.columns})


def with_feature_array(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a ``features`` array in the given order, using 0 for nulls, non-finite values and missing columns."""
    features = list(features)
    array_expr = transform_array(double_array(features), finite_or_zero)
    return with_columns(add_missing_features(df, features), {"features": array_expr})


def with_split_name(panel: DataFrame, cutoff: int) -> DataFrame:
    """Add ``split_name``: ``train`` for rows at or before the cutoff and ``validation`` for later rows."""
    return with_columns(
        panel, {"split_name": f"IF(ts_index <= {cutoff}, 'train', 'validation')"}
    )


def split_by_time(panel: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split the panel into rows at or before the cutoff time step and rows after it."""
    return panel.filter(f"ts_index <= {cutoff}"), panel.filter(f"ts_index > {cutoff}")


def with_row_roles(
    panel: DataFrame, last_training_step: int = LAST_TRAINING_STEP
) -> DataFrame:
    """Add ``row_role``: ``score`` for unlabelled rows, otherwise ``fit`` or ``validation`` by time step."""
    split_expr = f"IF(ts_index <= {last_training_step}, 'fit', 'validation')"
    return with_columns(
        panel, {"row_role": f"IF({IS_LABELLED}, {split_expr}, 'score')"}
    )

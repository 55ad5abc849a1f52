"""A DataFrame wrapper that packs features into a single array column.

Spark generates code for every column in every step of a plan. Sorts, joins and shuffles are therefore
several times faster when hundreds of features are stored as one array rather than as separate columns.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from foreloom.functions.frames import with_columns
from foreloom.functions.values import (
    array,
    double_array,
    transform_array,
    finite_or_zero,
)
from foreloom.sources.scratch import temporary_copy


@dataclass(frozen=True)
class FeatureSet:
    """A DataFrame with a ``features`` array column, plus each element's name and original data type."""

    rows: DataFrame
    types: Mapping[str, str]

    @classmethod
    def pack(cls, df: DataFrame, columns: Iterable[str]) -> "FeatureSet":
        """Pack the given columns into a new ``features`` array and drop the originals."""
        types = _get_column_types(df, columns)
        return cls(
            with_columns(df, {"features": double_array(types)}).drop(*types), types
        )

    @property
    def names(self) -> list[str]:
        """The feature names in array order."""
        return list(self.types)

    def places(self, names: Iterable[str]) -> list[int]:
        """Return the array indexes of the given features."""
        return list(map(self.names.index, names))

    def element(self, name: str) -> str:
        """Return the SQL expression for one feature's value."""
        return f"features[{self.names.index(name)}]"

    def change_rows(self, transform: Callable[[DataFrame], DataFrame]) -> "FeatureSet":
        """Apply a DataFrame transformation, which must preserve the feature array's layout."""
        return replace(self, rows=transform(self.rows))

    def absorb(self, df: DataFrame, columns: Iterable[str]) -> "FeatureSet":
        """Build a feature set from ``df``, appending the given columns to the array and dropping other new columns."""
        types = _get_column_types(df, columns)
        extended_df = with_columns(
            df, {"_extended": f"concat(features, {double_array(types)})"}
        )
        projected_df = extended_df.select(
            *(name for name in self.rows.columns if name != "features"), "_extended"
        )
        return FeatureSet(
            projected_df.withColumnRenamed("_extended", "features"),
            {**self.types, **types},
        )

    def zero_filled(self, precision: str = "double") -> "FeatureSet":
        """Cast the features to ``double`` or ``float``, and replace null, NaN and infinite values with 0."""
        # Spark widens a conditional over a float and 0 to double, so the result needs a second cast.
        filled_expr = transform_array(
            "features",
            lambda value: f"{precision}({finite_or_zero(f'{precision}({value})')})",
        )
        types = {
            name: precision if dtype == "double" else dtype
            for name, dtype in self.types.items()
        }
        return FeatureSet(with_columns(self.rows, {"features": filled_expr}), types)

    def keep(self, names: Iterable[str]) -> "FeatureSet":
        """Select a subset of the features, in the given order."""
        types = {name: self.types[name] for name in names}
        return FeatureSet(
            with_columns(self.rows, {"features": array(map(self.element, types))}),
            types,
        )

    def unpack(self, names: Iterable[str] | None = None) -> DataFrame:
        """Replace the array with one column per requested feature (all by default), cast to its original type."""
        names = self.names if names is None else names
        column_exprs = {
            name: f"CAST({self.element(name)} AS {self.types[name]})" for name in names
        }
        return with_columns(self.rows, column_exprs).drop("features")

    @contextmanager
    def stored(self, *partition_by: str) -> Iterator["FeatureSet"]:
        """Materialize the feature set to temporary storage for the duration of the context.

        Each feature is written as its own column, which compresses much better than a single array.
        """
        column_exprs = {
            f"_feature{i}": f"features[{i}]" for i in range(len(self.types))
        }
        with temporary_copy(
            with_columns(self.rows, column_exprs).drop("features"), *partition_by
        ) as stored_df:
            yield replace(
                self,
                rows=with_columns(stored_df, {"features": array(column_exprs)}).drop(
                    *column_exprs
                ),
            )


def _get_column_types(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    types = dict(df.dtypes)
    return {name: types[name] for name in columns}

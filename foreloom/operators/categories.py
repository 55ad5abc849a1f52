"""Category lookup tables for consistent index encoding across train and test."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foreloom.functions.frames import aggregate
from foreloom.functions.values import array
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.sizing import materialize_for_reuse
from foreloom.scaling.window import GroupWindow
from foreloom.schema import CATEGORY_KEYS

OVERALL = "overall"
KEYS_AND_OVERALL = (*CATEGORY_KEYS, OVERALL)
STATISTIC_KEYS = ("horizon", "key_name", "category")


def explode_categories(
    df: DataFrame, *keep_cols: str, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Unpivot the keys into ``key_name`` and ``category``, so a single aggregation covers all keys.

    The `OVERALL` key assigns all rows to one category of the same name.
    """
    pairs_expr = array(
        f"named_struct('key_name', '{key}', 'category', {repr(key) if key == OVERALL else key})"
        for key in keys
    )
    return df.selectExpr(f"inline({pairs_expr})", *keep_cols)


def select_category_key(lookup_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Filter a table built with `explode_categories` to one key, aliasing ``category`` as the join key."""
    return lookup_df.filter(f"key_name = '{key}'").selectExpr(
        f"category AS {key}", *columns
    )


def join_category_values(
    df: DataFrame, lookup_df: DataFrame, exprs_by_key: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Join values from a lookup table with one row per horizon, ``key_name`` and ``category``.

    ``exprs_by_key`` maps each category key, or `OVERALL`, to the expressions to select from the lookup table.
    """
    lookup_df = materialize_for_reuse(lookup_df)
    for key, exprs in exprs_by_key.items():
        key_lookup_df = select_category_key(lookup_df, key, "horizon", *exprs).drop(
            OVERALL
        )
        df = lookup_join(
            df, key_lookup_df, ["horizon"] if key == OVERALL else ["horizon", key]
        )
    return df


def fit_category_indexes(combined_df: DataFrame) -> DataFrame:
    """Index each key's values from 0 in code-point order, and flag their presence in train and test."""
    flag_exprs = {
        "in_train": "bool_or(panel = 'train')",
        "in_test": "bool_or(panel = 'test')",
    }
    categories_df = materialize_for_reuse(
        aggregate(
            explode_categories(combined_df, "panel"),
            ["key_name", "category"],
            flag_exprs,
        )
    )
    window = GroupWindow(["key_name"], ["category"])
    indexed_df = window.apply(
        categories_df, {"category_idx": f"int({window.position})"}
    )
    return indexed_df.select("key_name", "category", "category_idx", *flag_exprs)


def with_category_indexes(df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add ``<key>_idx`` for each category key."""
    for key in CATEGORY_KEYS:
        df = lookup_join(
            df, select_category_key(index_df, key, f"category_idx AS {key}_idx"), [key]
        )
    return df

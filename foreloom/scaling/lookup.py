"""Skew-aware lookup joins for adding fitted values to rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foreloom.functions.frames import with_columns
from foreloom.scaling.sizing import (
    NUM_SPLITS_COLUMN,
    find_skewed_groups,
    fits_broadcast,
    has_small_inputs,
    materialize_for_reuse,
)
from foreloom.sources.scratch import materialize

_SALT_COLUMN = "_salt"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Left-join a lookup table that has at most one row per join key.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise, skewed keys are salted
    with the hash of ``spread_by`` to distribute their rows across tasks, and only the lookup rows
    for those keys are replicated.
    """
    join_keys = list(join_keys)
    if any(isinstance(field.dataType, ArrayType) for field in lookup_df.schema):
        # Array columns can make a table much larger than its inputs, so always measure its actual size.
        lookup_df = materialize(lookup_df)
    elif has_small_inputs(lookup_df) and has_small_inputs(df):
        return df.join(lookup_df, join_keys, "left")
    else:
        lookup_df = materialize_for_reuse(lookup_df)
    return join_materialized(df, lookup_df, join_keys, spread_by)


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like `lookup_join`, for a lookup table that is already materialized and therefore cheap to measure."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    return join_shuffled(df, lookup_df, join_keys, spread_by, how)


def join_shuffled(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Shuffle-join a lookup table that is too large to broadcast or grows with ``df``, salting skewed keys."""
    skewed_groups = find_skewed_groups(df, join_keys)
    return salted_join(
        df,
        lookup_df,
        join_keys,
        None if skewed_groups is None else skewed_groups.pieces,
        spread_by,
        how,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    split_counts_df: DataFrame | None,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Shuffle-join two tables or streams, salting each key in ``split_counts_df`` into its given number of buckets."""
    if split_counts_df is None:
        return df.join(lookup_df.hint("merge"), join_keys, how)
    n_buckets = f"coalesce({NUM_SPLITS_COLUMN}, 1)"

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            input_df.join(split_counts_df, join_keys, "left"), {_SALT_COLUMN: salt_expr}
        ).drop(NUM_SPLITS_COLUMN)

    salted_df = add_salt(df, f"pmod(xxhash64({spread_by}), {n_buckets})")
    replicated_df = add_salt(lookup_df, f"explode(sequence(0L, {n_buckets} - 1))")
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)

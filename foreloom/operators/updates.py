"""Upserts of late-arriving and corrected rows into a panel."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from foreloom.functions.frames import select_columns, with_columns
from foreloom.functions.values import is_in
from foreloom.scaling.sizing import broadcast_if_fits, materialize_for_reuse
from foreloom.schema import HORIZONS, KEY_COLUMNS, SERIES_KEYS


def with_rejection_reason(updates_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each update's comma-separated validation errors, or null if it is valid."""
    error_exprs = [
        f"IF({name} IS NULL, 'missing_{name}', NULL)" for name in KEY_COLUMNS
    ]
    error_exprs.append(f"IF(NOT {is_in('horizon', HORIZONS)}, 'unknown_horizon', NULL)")
    return with_columns(
        updates_df, {"reason": f"nullif(concat_ws(',', {', '.join(error_exprs)}), '')"}
    )


def filter_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates that have no null keys and a known horizon."""
    return with_rejection_reason(updates_df).filter("reason IS NULL").drop("reason")


def rejected_updates(updates_df: DataFrame) -> DataFrame:
    """Return invalid updates with their ``reason``, deduplicated by ``update_id``."""
    return get_latest_updates(
        with_rejection_reason(updates_df).filter("reason IS NOT NULL"), "update_id"
    )


def get_latest_updates(updates_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest update for each key, breaking ties by the highest ``update_id``.

    Spark also applies the top-1 filter before the shuffle, so each task shuffles
    at most one row per key, even for heavily skewed keys.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, update_id DESC)"
    return (
        with_columns(updates_df, {"_age": row_number_expr})
        .filter("_age = 1")
        .drop("_age")
    )


@dataclass(frozen=True)
class UpsertResult:
    """The result of `upsert`: the merged panel and the keys of the affected series."""

    merged: DataFrame
    touched_series: DataFrame


def upsert(panel: DataFrame, updates_df: DataFrame) -> UpsertResult:
    """Upsert the latest valid update for each id, replacing any existing row in full.

    Adds ``update_id`` and ``merge_action`` columns. If the updated ids are small enough to broadcast, the
    panel is scanned without a shuffle. When a row changes series, both the old and new series are affected.
    """
    latest_updates_df = materialize_for_reuse(
        select_columns(
            get_latest_updates(filter_valid_updates(updates_df)),
            [*panel.columns, "update_id"],
        )
    )
    updated_ids_df = broadcast_if_fits(latest_updates_df.select("id"))
    unchanged_df = panel.join(updated_ids_df, "id", "left_anti").selectExpr(
        "*", "'kept' AS merge_action"
    )
    replaced_df = materialize_for_reuse(
        panel.select("id", *SERIES_KEYS).join(updated_ids_df, "id", "left_semi")
    )
    upserted_df = latest_updates_df.join(
        replaced_df.selectExpr("id", "'updated' AS merge_action"), "id", "left"
    )
    return UpsertResult(
        merged=upserted_df.fillna("inserted", "merge_action").unionByName(
            unchanged_df, allowMissingColumns=True
        ),
        touched_series=latest_updates_df.select(*SERIES_KEYS)
        .unionByName(replaced_df.drop("id"))
        .distinct(),
    )

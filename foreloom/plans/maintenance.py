"""Jobs that update stored tables with late-arriving and restated rows."""

from pyspark.sql import DataFrame, SparkSession

from foreloom.operators import series
from foreloom.operators.cleaning import non_finite_to_null, nans_to_nulls
from foreloom.operators.updates import UpsertResult, rejected_updates, upsert
from foreloom.plans.job import job
from foreloom.plans.results import listed_features
from foreloom.scaling.sizing import broadcast_if_fits, materialize_for_reuse
from foreloom.schema import KEY_COLUMNS, OUTCOME_COLUMNS, SERIES_KEYS
from foreloom.sources.keyed_table import KeyedTable
from foreloom.sources.scratch import resolve_output_folder
from foreloom.sources.tables import read_table, store_table

TRACKED_FEATURE = "feature_al"


@job
def panel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the training panel and write the result to ``merged_panel``.

    The latest valid update for each id replaces the entire row. Updates with a missing key or unknown
    horizon are written to ``rejected_updates`` with a rejection reason. Input tables are not modified.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    train = read_table(spark, data_dir, "panel_train")
    updates = read_table(spark, data_dir, "panel_updates")
    store_table(rejected_updates(updates), f"{output_dir}/rejected_updates")
    merged = store_table(
        nans_to_nulls(upsert(train, updates).merged), f"{output_dir}/merged_panel"
    )
    return merged.selectExpr(
        *KEY_COLUMNS,
        listed_features(train),
        *OUTCOME_COLUMNS,
        "update_id",
        "merge_action",
    )


@job
def refresh_series_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the series feature table, then refresh it incrementally from the update feed.

    Only series that gain, change or lose a row are recomputed, and their rows are flagged as
    ``refreshed``. The result is equivalent to a full rebuild.
    """
    train = series.select_series_columns(
        read_table(spark, data_dir, "panel_train"), [TRACKED_FEATURE, "y_target"]
    )
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/series_features", ["id"]
    )
    table.replace(tracked_features(train, refreshed=False))
    refresh_changed_series(
        table, upsert(train, read_table(spark, data_dir, "panel_updates"))
    )
    return table.read()


def refresh_changed_series(table: KeyedTable, upsert_result: UpsertResult) -> None:
    """Recompute and merge features for the series affected by an upsert, without rewriting other series."""
    affected_df = upsert_result.merged.join(
        broadcast_if_fits(upsert_result.touched_series), list(SERIES_KEYS), "left_semi"
    )
    table.merge(tracked_features(materialize_for_reuse(affected_df), refreshed=True))


def tracked_features(panel: DataFrame, refreshed: bool) -> DataFrame:
    """Compute the incrementally maintained series features and add the ``refreshed`` flag."""
    window = series.series_window()
    label_columns = series.label_history_columns(window)
    columns = {
        "refreshed": str(refreshed),
        "obs_idx": series.lifecycle_columns(window)["obs_idx"],
        **series.lags(window, {TRACKED_FEATURE: [1]}),
        **series.rolling_columns(window, [TRACKED_FEATURE], ("mean", "std"), [20]),
        **series.exponential_means(window, [TRACKED_FEATURE]),
        "y_lag1": label_columns["y_lag1"],
        "y_expand_mean": label_columns["y_expand_mean"],
    }
    return window.apply(non_finite_to_null(panel), columns).select("id", *columns)

"""Streaming jobs that consume the change feed of late and corrected rows."""

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import aggregate
from foreloom.functions.values import finite, quoted
from foreloom.operators.cleaning import IS_LABELLED, nans_to_nulls
from foreloom.operators.updates import with_rejection_reason
from foreloom.schema import MODEL_PREFIX, get_prediction_columns
from foreloom.sources.keyed_table import KeyedTable
from foreloom.sources.scratch import materialize
from foreloom.sources.tables import store_table
from foreloom.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    deduplicate_stream,
    for_each_batch,
    read_stream,
    run_stream,
)

_LABEL_SALT_BUCKETS = 1024


def upsert_panel_updates(
    spark: SparkSession, feed_path: str, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest valid version of each id into ``panel``, along with its version count.

    Invalid updates are deduplicated and appended to ``rejected_updates`` with a rejection reason.
    """
    feed = read_stream(spark, feed_path, trigger)
    value_columns_sql = ", ".join(quoted(name) for name in feed.columns if name != "id")
    updates = with_rejection_reason(
        deduplicate_stream(nans_to_nulls(feed), "update_id")
    )
    # Give each invalid update its own grouping key so that one query can write both outputs.
    keyed_updates = updates.selectExpr(
        "*", "IF(reason IS NULL, NULL, update_id) AS rejected_id"
    )
    agg_exprs = {
        "newest": f"max_by(struct({value_columns_sql}, reason), struct(updated_at, update_id))",
        "n_versions": "count(*)",
    }
    latest_versions = aggregate(keyed_updates, ["id", "rejected_id"], agg_exprs).select(
        "id", "newest.*", "n_versions"
    )
    table = KeyedTable(spark, f"{output_dir}/panel", ["id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = materialize(batch)
        table.merge(changes.filter("reason IS NULL").drop("reason"), batch_id)
        rejected = changes.filter("reason IS NOT NULL").drop("n_versions")
        store_table(rejected, f"{output_dir}/rejected_updates/batch={batch_id}")

    run_stream(
        spark,
        for_each_batch(latest_versions, write_batch).outputMode("update"),
        table.path,
        trigger,
    )
    return table.read()


def join_label_stream(
    spark: SparkSession,
    predictions_path: str,
    feed_path: str,
    output_dir: str,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the label and prediction streams, appending each label version and its model errors to ``matches``.

    Each prediction column ``pred_x`` produces ``error_x``. The join key is salted for every id to
    prevent skew, since any id can become a hot key at any time. A prediction is replicated only for
    the salt values seen so far for its id.
    """
    predictions = read_stream(spark, predictions_path, trigger)
    labels = (
        read_stream(spark, feed_path, trigger)
        .filter(f"id IS NOT NULL AND {IS_LABELLED}")
        .selectExpr(
            "update_id",
            "id",
            "y_target",
            f"pmod(xxhash64(update_id), {_LABEL_SALT_BUCKETS}) AS salt",
        )
    )
    salted_predictions = deduplicate_stream(
        labels.select("id", "salt"), "id", "salt"
    ).join(predictions, "id")
    matched = deduplicate_stream(labels, "update_id").join(
        salted_predictions, ["id", "salt"]
    )
    error_exprs = (
        f"y_target - {finite(column)} AS error_{column.removeprefix(MODEL_PREFIX)}"
        for column in get_prediction_columns(predictions)
    )
    return append_stream(
        matched.selectExpr("update_id", "id", "y_target", *error_exprs),
        f"{output_dir}/matches",
        trigger,
    )

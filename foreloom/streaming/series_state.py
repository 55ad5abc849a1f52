"""Incrementally maintained lag, rolling and exponentially weighted features for each series' next row.

A late row shifts the lag offset of every earlier row. The state of a series is therefore its *tail*:
the most recent rows, plus one summary row with the count and exponentially weighted mean of all older
rows. If a late row falls within the summarised range, the series is rebuilt from a narrow history table.
"""

from operator import call

from pyspark.sql import DataFrame, SparkSession

from foreloom.functions.frames import aggregate
from foreloom.functions.values import double, finite
from foreloom.models.parallel import run_in_parallel
from foreloom.scaling.groups import ExponentialDecay
from foreloom.scaling.sizing import broadcast_if_fits
from foreloom.scaling.window import GroupWindow
from foreloom.schema import CATEGORY_KEYS, RAW_FEATURE_PREFIX, SERIES_KEYS, SERIES_ORDER
from foreloom.sources.bucketed_table import BucketedTable
from foreloom.sources.keyed_table import KeyedTable
from foreloom.sources.scratch import materialize, scratch_scope
from foreloom.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    for_each_batch,
    read_stream,
    run_stream,
)

LAGS = (1, 3, 5, 10, 25)
ROLLING_ROWS = 20
EWM_SPAN = 10

_TAIL_ROWS = max(*LAGS, ROLLING_ROWS)
_DECAY = ExponentialDecay(EWM_SPAN)
_SORT_KEY = f"struct({', '.join(SERIES_ORDER)})"


def maintain_series_state(
    spark: SparkSession,
    history_path: str,
    stream_path: str,
    output_dir: str,
    trigger: Pace = AVAILABLE_NOW,
    feature: str = "feature_al",
) -> DataFrame:
    """Maintain one feature row per series in ``series_state``, bootstrapped from a historical panel.

    Each micro-batch recomputes only the affected series, and reads and rewrites only their buckets.
    """
    keys = list(SERIES_KEYS)
    history = BucketedTable(spark, f"{output_dir}/series_history", keys)
    tails = BucketedTable(spark, f"{output_dir}/series_tails", keys)
    state = KeyedTable(spark, f"{output_dir}/series_state", keys)
    column_prefix = feature.removeprefix(RAW_FEATURE_PREFIX)

    def select_observations(panel: DataFrame) -> DataFrame:
        key_exprs = (
            "int(horizon) AS horizon",
            *CATEGORY_KEYS,
            "int(ts_index) AS ts_index",
            "id",
        )
        return panel.selectExpr(*key_exprs, f"double({finite(feature)}) AS value")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        revision = batch_id + 1
        buckets = tails.buckets_of(batch)
        stored_tails = tails.read(buckets, batch_id)
        affected_series = broadcast_if_fits(
            aggregate(batch, keys, {"earliest": f"min({_SORT_KEY})"})
        )
        existing_rows = stored_tails.join(affected_series, keys, "left_semi").drop(
            "back", "age"
        )
        summary_rows = stored_tails.filter(f"back = {_TAIL_ROWS}").join(
            affected_series, keys
        )
        stale_series = broadcast_if_fits(
            summary_rows.filter(f"earliest < {_SORT_KEY}").select(*keys)
        )
        if stale_buckets := history.buckets_of(stale_series):
            rebuilt_rows = _to_state_rows(
                history.read(stale_buckets, batch_id).join(
                    stale_series, keys, "left_semi"
                )
            )
            existing_rows = existing_rows.join(
                stale_series, keys, "left_anti"
            ).unionByName(rebuilt_rows)
        updated_tails = materialize(
            _compact_history(existing_rows.unionByName(_to_state_rows(batch)))
        )
        # Write order does not matter, because a replayed batch starts from the previous revision of every table.
        writes = (
            lambda: history.append(batch, revision),
            lambda: tails.replace(
                updated_tails.unionByName(
                    stored_tails.join(affected_series, keys, "left_anti")
                ),
                buckets,
                revision,
            ),
            lambda: state.merge(
                _aggregate_series_features(updated_tails, column_prefix), revision
            ),
        )
        run_in_parallel(spark, call, writes)

    if not state.exists():
        with scratch_scope(spark):
            historical_rows = select_observations(spark.read.parquet(history_path))
            initial_tails = materialize(
                _compact_history(_to_state_rows(historical_rows))
            )
            run_in_parallel(
                spark,
                call,
                (
                    lambda: history.create(historical_rows),
                    lambda: tails.create(initial_tails),
                ),
            )
            state.merge(
                _aggregate_series_features(initial_tails, column_prefix), revision=0
            )
    stream = select_observations(read_stream(spark, stream_path, trigger))
    run_stream(spark, for_each_batch(stream, process_batch), state.path, trigger)
    return state.read()


def _to_state_rows(observations: DataFrame) -> DataFrame:
    """Convert individual observations to the schema of a summary row.

    Adds ``n_rows`` (row count), ``mean`` (exponentially weighted mean), ``weight`` (the mean's total
    weight as of the latest non-null value) and ``idle`` (number of null rows since that value).
    """
    weight_expr = f"IF(value IS NULL, NULL, {double(1 - _DECAY.decay)}) AS weight"
    return observations.selectExpr(
        "*",
        "1L AS n_rows",
        "value AS mean",
        weight_expr,
        "IF(value IS NULL, NULL, 0L) AS idle",
    )


def _compact_history(state_rows: DataFrame) -> DataFrame:
    """Keep the latest `_TAIL_ROWS` rows of each series and aggregate older rows into one summary row.

    ``back`` is the zero-based offset from the latest row. ``age`` is the offset from the latest non-null value.
    """
    window = GroupWindow(SERIES_KEYS, SERIES_ORDER, descending=True)
    in_summary = f"{window.position} >= {_TAIL_ROWS}"
    distance = f"{window.position} + idle"
    min_distance, min_summary_distance = (
        window.running("min", expr, include_current=True)
        for expr in (distance, f"IF({in_summary}, {distance}, NULL)")
    )
    window_exprs = {
        "back": f"least({window.position}, {_TAIL_ROWS})",
        "distance": distance,
        "age": f"{distance} - {min_distance}",
        "age_in_fold": f"IF({in_summary}, {distance} - {min_summary_distance}, 0)",
    }
    agg_exprs = {
        **{name: f"max({_SORT_KEY}).{name}" for name in SERIES_ORDER},
        "value": f"max(value) FILTER (WHERE back < {_TAIL_ROWS})",
        "n_rows": "sum(n_rows)",
        "mean": _pooled_mean_sql("age_in_fold"),
        "weight": f"sum({_DECAY.faded('weight', 'age_in_fold')})",
        "idle": "min(distance - back)",
        "age": "min(age)",
    }
    return aggregate(
        window.apply(state_rows, window_exprs), [*SERIES_KEYS, "back"], agg_exprs
    )


def _pooled_mean_sql(age_column: str) -> str:
    return f"sum({_DECAY.faded('mean * weight', age_column)}) / sum({_DECAY.faded('weight', age_column)})"


def _aggregate_series_features(tails: DataFrame, column_prefix: str) -> DataFrame:
    rolling_filter = f"FILTER (WHERE back < {ROLLING_ROWS})"
    feature_exprs = {
        "n_rows": "sum(n_rows)",
        "last_ts": "max(ts_index)",
        **{
            f"{column_prefix}_lag{lag}": f"max(value) FILTER (WHERE back = {lag - 1})"
            for lag in LAGS
        },
        f"{column_prefix}_rmean_{ROLLING_ROWS}": f"avg(value) {rolling_filter}",
        f"{column_prefix}_rstd_{ROLLING_ROWS}": f"stddev_samp(value) {rolling_filter}",
        f"{column_prefix}_ewm{EWM_SPAN}": _pooled_mean_sql("age"),
    }
    return aggregate(tails, [*CATEGORY_KEYS, "horizon"], feature_exprs)

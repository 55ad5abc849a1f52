"""Test that ordered window functions match a Python reference, with and without group chunking."""

import statistics
from random import Random

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from foreloom.functions.frames import create_from_records
from foreloom.scaling.groups import POSITION_COLUMN, ChunkedGroupStrategy
from foreloom.scaling.sizing import MAX_GROUP_ROWS
from foreloom.scaling.window import GroupWindow
from tests.limits import LARGE_INPUT, settings


def make_readings(spark, groups):
    records = [
        (key, time, value)
        for key, values in groups.items()
        for time, value in enumerate(values)
    ]
    Random(1).shuffle(records)
    return create_from_records(spark, records, "key string, time int, value double")


def collect_by_group(rows, column):
    groups = {}
    for row in sorted(rows, key=lambda row: row.time):
        groups.setdefault(row.key, []).append(row[column])
    return groups


def reference_window_values(values, i):
    def drop_nulls(window_values):
        return [value for value in window_values if value is not None]

    preceding = drop_nulls(values[:i])
    trailing = drop_nulls(values[max(i - 3, 0) : i])
    value_weight_pairs = [
        (value, (9 / 11) ** (i - j))
        for j, value in enumerate(values[:i])
        if value is not None
    ]
    return {
        "position": i,
        "lag": values[i - 9] if i >= 9 else None,
        "lead": values[i + 2] if i + 2 < len(values) else None,
        "std": statistics.stdev(trailing) if len(trailing) > 1 else None,
        "total": sum(preceding) if preceding else None,
        "lowest": min(drop_nulls(values[: i + 1]), default=None),
        "last": preceding[-1] if preceding else None,
        "mean": (
            statistics.fmean(*zip(*value_weight_pairs, strict=True))
            if value_weight_pairs
            else None
        ),
    }


def assert_windows_match_reference(spark, groups, descending):
    window = GroupWindow(["key"], ["time"], descending)
    columns = {
        "position": window.position,
        "lag": window.earlier("value", 9),
        "lead": window.later("value", 2),
        "std": window.trailing("stddev_samp", "value", 3),
        "total": window.running("sum", "value"),
        "lowest": window.running("min", "value", include_current=True),
        "last": window.last_present("value"),
        "mean": window.exponential_mean("value", 10),
    }
    rows = window.apply(make_readings(spark, groups), columns).collect()
    assert len(rows) == sum(map(len, groups.values()))
    for row in rows:
        values = groups[row.key]
        expected = (
            reference_window_values(values[::-1], len(values) - 1 - row.time)
            if descending
            else reference_window_values(values, row.time)
        )
        assert {name: row[name] for name in columns} == pytest.approx(
            expected, abs=1e-9
        )


@pytest.mark.parametrize("descending", [False, True])
def test_window_functions_match_reference(spark, any_plan, descending):
    rng = Random(2)
    groups = {
        "hot": [
            None if 20 < i < 45 or rng.random() < 0.2 else rng.gauss()
            for i in range(70)
        ],
        "empty": [None] * 15,
        "short": [1.0, 2.0],
        None: [float(i) for i in range(12)],
    }
    assert_windows_match_reference(spark, groups, descending)


@examples(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.floats(-1e3, 1e3), min_size=12, max_size=40),
    st.integers(1, 11),
)
def test_window_functions_match_reference_for_any_chunk_size(spark, values, chunk_size):
    with settings(spark, LARGE_INPUT | {MAX_GROUP_ROWS.setting: chunk_size}):
        assert_windows_match_reference(spark, {"hot": values}, descending=False)


@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_INPUT | {MAX_GROUP_ROWS.setting: 1000}],
    ids=["whole", "chunked"],
)
def test_exponential_mean_handles_long_series_and_long_null_gaps(spark, limits):
    rng = Random(3)
    initial_values = [rng.gauss() for _ in range(4000)]
    window = GroupWindow(["key"], ["time"])
    columns = {
        f"span{span}": window.exponential_mean("value", span) for span in (3, 10)
    }
    with settings(spark, limits):
        rows = window.apply(
            make_readings(spark, {"a": [*initial_values, *[None] * 5000, 2.5, None]}),
            columns,
        ).collect()
    for span in (3, 10):
        expected_means = pd.Series(initial_values).ewm(span=span).mean().tolist()
        assert collect_by_group(rows, f"span{span}")["a"] == pytest.approx(
            [None, *expected_means, *expected_means[-1:] * 5000, 2.5], abs=1e-12
        )


@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_INPUT | {MAX_GROUP_ROWS.setting: 300}],
    ids=["whole", "chunked"],
)
def test_exponential_mean_matches_pandas_after_extreme_outlier(spark, limits):
    groups = {
        "a": [1e30, *[1.0] * 400],
        "b": [1e110, *[1.0] * 1400],
        "c": [1e300, *[1.0] * 3700],
    }
    window = GroupWindow(["key"], ["time"])
    with settings(spark, limits):
        rows = window.apply(
            make_readings(spark, groups), {"mean": window.exponential_mean("value", 10)}
        ).collect()
    for key, means in collect_by_group(rows, "mean").items():
        assert means[1:] == pytest.approx(
            pd.Series(groups[key][:-1]).ewm(span=10).mean().tolist(), rel=1e-9
        )


def test_exponential_mean_does_not_overflow_on_large_values(spark):
    window = GroupWindow(["key"], ["time"])
    result_df = window.apply(
        make_readings(spark, {"a": [1e308] * 1200}),
        {"mean": window.exponential_mean("value", 10)},
    )
    assert collect_by_group(result_df.collect(), "mean")["a"][1:] == pytest.approx(
        [1e308] * 1199
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    window = GroupWindow(["key"], ["time"])
    columns = {"total": window.running("sum", "value"), "task": "spark_partition_id()"}
    spark_conf = LARGE_INPUT | {
        MAX_GROUP_ROWS.setting: 50,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, spark_conf):
        rows = window.apply(
            make_readings(spark, {"hot": [1.0] * 4000}), columns
        ).collect()
    assert pd.Series(row.task for row in rows).value_counts().max() < 2000


def test_row_positions_are_consecutive_across_sort_partitions(spark):
    df = make_readings(spark, {"a": [0.0] * 500, "b": [0.0] * 3, "c": [0.0] * 300})
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_rows = (
            ChunkedGroupStrategy(["key"], ["time"], 10).numbered(df).collect()
        )
    assert len(numbered_rows) == 803
    assert all(row[POSITION_COLUMN] == row.time for row in numbered_rows)


def test_rejects_unsupported_running_aggregate_and_invalid_span():
    window = GroupWindow(["key"], ["time"])
    with pytest.raises(ValueError, match="running avg"):
        window.running("avg", "value")
    with pytest.raises(ValueError, match="span above 1"):
        window.exponential_mean("value", 1)

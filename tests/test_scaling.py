"""Ranks, quantiles and lookup joins are exact under every plan, and size checks select the right strategy."""

import numpy as np
import pandas as pd
import pytest

from foreloom.functions.frames import create_from_records
from foreloom.scaling.lookup import lookup_join
from foreloom.scaling.quantiles import exact_quantiles
from foreloom.scaling.ranks import fractional_ranks
from foreloom.scaling.sizing import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    find_skewed_groups,
    fits_broadcast,
    has_small_inputs,
)
from tests.limits import LARGE_INPUT, SKEWED_INPUT, settings
from tests.plans import physical_plan

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "low": 0.005,
    "middle": 0.5,
    "near_middle": 0.5001,
    "high": 0.995,
    "highest": 1.0,
}


def test_ranks_match_pandas(spark, any_plan):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": np.arange(200).astype(str),
            "step": ["hot"] * 150
            + ["blank"] * 20
            + ["lone"]
            + [f"small{i % 6}" for i in range(29)],
            "tied": rng.choice([-0.0, 0.0, 1.0, 2.0, np.nan], 200),
            "spread": rng.normal(size=200).round(1),
        }
    )
    pdf.loc[pdf.step == "blank", ["tied", "spread"]] = np.nan
    records = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    df = create_from_records(
        spark, records, "id string, step string, tied double, spread double"
    )
    ranks = (
        fractional_ranks(df, ["step"], {"tied_rank": "tied", "spread_rank": "spread"})
        .toArrow()
        .to_pandas()
    )
    expected = pdf.set_index("id").groupby("step").rank(pct=True).add_suffix("_rank")
    pd.testing.assert_frame_equal(
        ranks.set_index("id").sort_index(), expected.sort_index()
    )


def test_quantiles_match_numpy(spark, any_plan):
    rng = np.random.default_rng(2)
    groups = {
        "large": rng.standard_t(2, 60_000),
        "tied": rng.integers(0, 3, 20_000).astype(float),
        "two_halves": np.repeat([1.0, 9.0], 8000),
        **{
            f"size{size}": rng.normal(size=size)
            for size in (1, 2, 3, 4, 199, 200, 201, 3334)
        },
    }
    records = [
        (key, value)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_from_records(
        spark, [*records, ("blank", None)], "key string, value double"
    )
    actual = {
        row.key: row
        for row in exact_quantiles(df, ["key"], "value", QUANTILE_LEVELS).collect()
    }
    assert actual.pop("blank")[1:] == (1, 0, *[None] * len(QUANTILE_LEVELS))
    for key, values in groups.items():
        expected = (
            len(values) + 1,
            len(values),
            *np.quantile(values, list(QUANTILE_LEVELS.values())),
        )
        assert actual[key][1:] == pytest.approx(expected, rel=1e-12)


def test_median_includes_infinite_values(spark, any_plan):
    records = [("a", 1.0), ("a", np.inf), ("a", np.inf), ("b", -np.inf), ("b", 1.0)]
    df = create_from_records(spark, records, "key string, x double")
    medians = exact_quantiles(df, ["key"], "x", {"median": 0.5})
    assert {row.key: row.median for row in medians.collect()} == {
        "a": np.inf,
        "b": -np.inf,
    }


def test_lookup_join_returns_each_input_row_once(spark, any_plan):
    keys = ["hot"] * 60 + ["unknown"] * 20 + ["rare", None]
    df = create_from_records(spark, enumerate(keys), "id int, key string")
    lookup_df = create_from_records(
        spark, [("hot", 1), ("rare", 2), ("unused", 3)], "key string, found int"
    )
    joined = sorted(
        (row.id, row.found) for row in lookup_join(df, lookup_df, ["key"]).collect()
    )
    assert joined == [
        (row_id, {"hot": 1, "rare": 2}.get(key)) for row_id, key in enumerate(keys)
    ]


def test_lookup_join_broadcasts_small_tables_and_otherwise_salts_skewed_keys(spark):
    df = spark.range(4000).selectExpr("id", "IF(id < 3900, 0, id) AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS found")
    with settings(spark, LARGE_INPUT):
        assert "BroadcastHashJoin" in physical_plan(lookup_join(df, lookup_df, ["key"]))
    with settings(
        spark, SKEWED_INPUT | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        salted_df = lookup_join(df, lookup_df, ["key"]).selectExpr(
            "found", "spark_partition_id() AS task"
        )
        assert "SortMergeJoin" in physical_plan(salted_df)
        assert (
            pd.Series(row.task for row in salted_df.collect()).value_counts().max()
            < 2000
        )


def test_broadcast_size_accounts_for_strings_and_arrays(spark):
    with settings(spark, {MAX_BROADCAST_BYTES.setting: 1000}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 200) AS long_key")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("array_repeat(1d, 50) AS grid")
        )


def test_input_is_small_only_if_all_sources_are_small(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**10)
    assert has_small_inputs(small_df)
    assert not has_small_inputs(small_df.union(large_df.limit(1)))


def test_only_groups_over_row_limit_are_skewed(spark):
    df = spark.range(11).selectExpr("id < 6 AS key")
    with settings(spark, LARGE_INPUT | {MAX_GROUP_ROWS.setting: 5}):
        assert [
            row.key for row in find_skewed_groups(df, ["key"]).pieces.collect()
        ] == [True]
    with settings(spark, LARGE_INPUT | {MAX_GROUP_ROWS.setting: 6}):
        assert find_skewed_groups(df, ["key"]) is None


def test_key_sampling_detects_skewed_groups_at_realistic_row_limit(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 4 = 0 THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id END AS key"
    )
    with settings(spark, LARGE_INPUT):
        assert [
            row.key for row in find_skewed_groups(df, ["key"]).pieces.collect()
        ] == [-1]


def test_ranks_split_groups_by_relative_rather_than_absolute_size(spark):
    uniform_df, skewed_df = (
        spark.range(6000).selectExpr("id", f"{step_expr} AS step", "double(id) AS x")
        for step_expr in ("id % 60", "IF(id < 2000, -1, id % 60)")
    )
    with settings(spark, LARGE_INPUT | {MAX_GROUP_ROWS.setting: 10}):
        assert (
            physical_plan(fractional_ranks(uniform_df, ["step"], {"rank": "x"})).count(
                "Exchange"
            )
            == 1
        )
        assert [
            row.step
            for row in find_skewed_groups(
                skewed_df, ["step"], can_spill=True
            ).pieces.collect()
        ] == [-1]

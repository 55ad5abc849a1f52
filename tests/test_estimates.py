"""Approximate jobs stay within their stated error bounds of the exact results."""

import math

import numpy as np
import pandas as pd
from foreloom.operators.imputation import estimate_medians
from foreloom.operators.profiling import estimate_key_counts, estimate_label_quantiles
from foreloom.plans import (
    features,
    features_sql,
    preparation,
    preparation_sql,
    profiling,
)
from foreloom.plans.shared_sql import FEATURES, LABELLED, STACKED
from tests.comparing import run_sql

QUANTILE_LEVELS = {"clip_lo": 0.005, "clip_hi": 0.995, "q10": 0.1, "q90": 0.9}


def assert_within_rank_tolerance(estimate, values, level):
    sorted_values, n = np.sort(values), len(values)
    low, high = np.clip(
        [math.floor((level - 0.001) * n), math.ceil((level + 0.001) * n + 1)], 1, n
    )
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def assert_label_quantiles(estimates, labels):
    assert len(estimates) == 2 * (
        labels.horizon.nunique() + labels.groupby(["horizon", "sub_code"]).ngroups
    )
    for row in estimates:
        assert (row.key_name == "overall") == row.quantile_name.startswith("clip")
        in_category = (labels.sub_code == row.category) | (row.key_name == "overall")
        group = labels[(labels.horizon == row.horizon) & in_category]
        assert row.n_labels == len(group)
        assert_within_rank_tolerance(
            row.estimate, group.y_target, QUANTILE_LEVELS[row.quantile_name]
        )


def test_approx_ranks_are_close_to_exact_ranks(spark, data_dir):
    estimates = (
        features.approx_cross_section_ranks(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    estimates = estimates.drop(columns=["horizon", "ts_index"])
    exact = (
        run_sql(features_sql.CROSS_SECTION_RANKS, data_dir)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        estimates, exact[estimates.columns], rtol=0, atol=0.01
    )


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    filled = run_sql(
        f"FROM ({preparation_sql.FORWARD_FILL}) WHERE panel = 'train'", data_dir
    )
    features_pdf = pd.DataFrame(
        filled["features"].to_pylist(), columns=FEATURES, dtype=float
    )
    estimates = preparation.approx_feature_medians(spark, data_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(FEATURES)
    for row in estimates:
        values = features_pdf[row.feature].dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert row.estimate is None
        else:
            assert_within_rank_tolerance(row.estimate, values, 0.5)


def test_approx_label_quantiles_are_within_rank_tolerance(spark, data_dir):
    labels = run_sql(
        f"SELECT horizon, sub_code, y_target FROM {LABELLED}", data_dir
    ).to_pandas()
    assert_label_quantiles(
        profiling.approx_label_quantiles(spark, data_dir).collect(), labels
    )


def test_approx_quantiles_stay_accurate_when_sketches_are_merged(spark):
    columns = ["1 AS horizon", "string(id % 2) AS sub_code", "randn(4) AS y_target"]
    df = spark.range(0, 200_000, 1, 16).selectExpr(*columns)
    labels = df.toArrow().to_pandas()
    assert_label_quantiles(estimate_label_quantiles(df).collect(), labels)
    assert_within_rank_tolerance(
        estimate_medians(df, ["y_target"]).first().estimate, labels.y_target, 0.5
    )


def test_approx_key_counts_are_close_to_exact_counts(spark, data_dir):
    count_exprs = "count(*), count(DISTINCT code), count(DISTINCT sub_code), count(DISTINCT ts_index)"
    query = f"""SELECT coalesce(panel, 'both'), {count_exprs}, count(DISTINCT (code, sub_code, sub_category, horizon))
        FROM {STACKED} GROUP BY ROLLUP (panel) ORDER BY 1"""
    exact = run_sql(query, data_dir).to_pandas().iloc[:, 1:].to_numpy()
    estimates = np.array(
        [
            row[1:]
            for row in sorted(profiling.approx_key_counts(spark, data_dir).collect())
        ]
    )
    assert (estimates[:, 0] == exact[:, 0]).all()
    assert (abs(estimates - exact) <= np.maximum(0.05 * exact, 2)).all()


def test_approx_key_counts_stay_accurate_at_high_cardinality(spark):
    keys = ["string(id) AS code", "string(id % 5000) AS sub_code", "'' AS sub_category"]
    df = spark.range(300_000).selectExpr(
        "'train' AS panel", *keys, "1 AS horizon", "id % 70 AS ts_index"
    )
    estimates = estimate_key_counts(df).collect()
    by_panel = {row.panel: row[1:] for row in estimates}
    np.testing.assert_allclose(
        by_panel["both"], [300_000, 300_000, 5000, 70, 300_000], rtol=0.05
    )
    assert by_panel["test"] == (0, 0, 0, 0, 0)

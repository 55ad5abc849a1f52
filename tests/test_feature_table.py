"""Tests for the feature table: data leakage, missing input columns and feature configuration."""

import numpy as np
import pandas as pd
import pytest

from foreloom.functions.frames import map_columns
from foreloom.functions.values import text
from foreloom.operators.feature_table import (
    FULL_FEATURES,
    OPTIONAL_FAMILIES,
    PAST_ONLY_FEATURES,
    FeatureConfig,
    build_features,
)
from foreloom.plans import features
from foreloom.schema import KEY_COLUMNS, OUTCOME_COLUMNS, raw_features
from foreloom.sources.tables import read_panels, read_table
from tests.comparing import assert_same_rows


def test_past_only_features_ignore_own_labels_future_steps_and_other_horizons(
    spark, odd_dir
):
    train, test = read_panels(spark, odd_dir)
    max_id_per_code = (
        train.where("horizon = 1 AND ts_index = 3600")
        .groupBy("code")
        .agg({"id": "max"})
        .collect()
    )
    id_filter = f"id IN ({', '.join(text(row_id) for _, row_id in max_id_per_code)})"

    def perturb_panel(panel):
        panel = map_columns(
            panel, raw_features(panel), lambda value: f"IF(ts_index > 3600, 7, {value})"
        )
        panel = map_columns(
            panel,
            ["y_target"],
            lambda label: f"IF(ts_index > 3600 OR {id_filter}, 99, {label})",
        )
        return panel.where("horizon = 1")

    before, after = (
        build_features(*panels, PAST_ONLY_FEATURES)
        .rows.where(id_filter)
        .select("id", "features")
        .toArrow()
        for panels in [(train, test), (perturb_panel(train), perturb_panel(test))]
    )
    assert before.num_rows > 1
    assert_same_rows(after, before)


def test_features_with_missing_input_columns_are_skipped(spark, sample_dir):
    train, test = read_panels(spark, sample_dir)
    input_columns = [*KEY_COLUMNS, "feature_al", "feature_cg", "feature_z"]
    table = build_features(
        train.select(*input_columns, *OUTCOME_COLUMNS),
        test.select(*input_columns),
        FULL_FEATURES,
    )
    assert {
        "al_x_cg",
        "feature_al_lag25",
        "pseudo_al_cg_diff",
        "feat_mean_rank",
        "y_lag1",
    } <= set(table.names)
    assert not [
        name for name in table.names if "_am" in name or "_bp" in name or "wap" in name
    ]
    assert np.isfinite(table.rows.toArrow()["features"].to_pylist()).all()


def test_builds_remaining_features_when_panel_has_no_raw_features(spark, sample_dir):
    train, test = read_panels(spark, sample_dir)
    table = build_features(
        train.select(*KEY_COLUMNS, *OUTCOME_COLUMNS),
        test.select(*KEY_COLUMNS),
        FULL_FEATURES,
    )
    assert (
        {len(row.features) for row in table.rows.collect()}
        == {len(table.names)}
        == {32}
    )


def test_combined_proxy_correlates_with_holdout_labels(spark, training_dir):
    proxies = (
        features.combined_proxy_features(spark, training_dir).toArrow().to_pandas()
    )
    train = (
        read_table(spark, training_dir, "panel_train")
        .select("id", "ts_index", "y_target")
        .toArrow()
        .to_pandas()
    )
    assert proxies.id.is_unique and np.isfinite(proxies.combined_proxy).all()
    assert (
        len(proxies)
        == len(train) + read_table(spark, training_dir, "panel_test").count()
    )
    joined_pdf = train.dropna().merge(proxies)
    fit_pdf = joined_pdf[joined_pdf.ts_index <= 3500]
    holdout_pdf = joined_pdf[joined_pdf.ts_index > 3500]
    assert fit_pdf.combined_proxy.mean() == pytest.approx(fit_pdf.y_target.mean())
    assert holdout_pdf.combined_proxy.corr(holdout_pdf.y_target) > 0.1


def test_optional_families_match_standalone_job_output(spark, sample_dir):
    table = build_features(
        *read_panels(spark, sample_dir), FeatureConfig(families=OPTIONAL_FAMILIES)
    )
    packed_pdf = table.rows.select("id", "features").toPandas()
    actual = pd.DataFrame(np.vstack(packed_pdf.features), packed_pdf.id, table.names)
    assert len(table.names) == 298
    for family in OPTIONAL_FAMILIES:
        expected = (
            getattr(features, family)(spark, sample_dir)
            .toPandas()
            .set_index("id")
            .fillna(0)
        )
        assert list(expected.columns) == PAST_ONLY_FEATURES.family_columns(family)
        np.testing.assert_allclose(
            actual.loc[expected.index, expected.columns], expected, atol=1e-9
        )


def test_feature_config_selects_key_features_lags_and_windows(spark, sample_dir):
    names = build_features(
        *read_panels(spark, sample_dir), FeatureConfig(("feature_z",), (2,), (4,))
    ).names
    suffixes = {
        name.removeprefix("feature_z_")
        for name in names
        if name.startswith("feature_z_")
    }
    assert suffixes == {"lag2", "diff1", "rmean_4", "rstd_4", "ewm10", "mom15", "dev5"}
    assert "feature_al_lag1" not in names

"""On large inputs, physical plans prune columns and partitions and avoid unnecessary shuffles."""

import re

import pytest
from foreloom.operators.feature_table import FULL_FEATURES, build_features
from foreloom.operators.updates import get_latest_updates, upsert
from foreloom.plans import features, preparation
from foreloom.sources.tables import read_horizons, read_panels, read_table
from tests.limits import LARGE_INPUT, settings
from tests.plans import physical_plan


@pytest.fixture(autouse=True)
def large_input(spark):
    with settings(spark, LARGE_INPUT | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (hash|range|Single|Round)", plan))


@pytest.mark.parametrize(
    "job",
    [
        features.row_statistics,
        features.target_encoding,
        features.frequency_encoding,
        features.cross_section_zscores,
        features.approx_cross_section_ranks,
        preparation.model_input_sets,
    ],
)
def test_row_wise_and_lookup_features_do_not_shuffle_panel(spark, sample_dir, job):
    assert count_shuffles(physical_plan(job(spark, sample_dir))) == 0


@pytest.mark.parametrize(
    "job",
    [
        features.series_lags,
        features.exponential_means,
        features.lead_interactions,
        features.delayed_target_history,
        features.cross_section_ranks,
        preparation.forward_fill,
    ],
)
def test_window_features_shuffle_once_without_python_udfs(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert not re.search("SinglePartition|Python|Pandas|Arrow", plan)


def test_scans_prune_unused_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        physical_plan(features.horizon_leads(spark, sample_dir), "formatted"),
    )
    assert set(re.findall(r"feature_\w+", " ".join(schemas))) == {
        "feature_al",
        "feature_am",
        "feature_cg",
        "feature_s",
    }


def test_feature_table_shuffles_wide_rows_once(spark, sample_dir):
    plan = physical_plan(
        build_features(*read_panels(spark, sample_dir), FULL_FEATURES).rows, "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\bfeatures#", plan)) == 1
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_prepare_panel_uses_one_shuffle_for_fill_and_sort(
    spark, sample_dir, monkeypatch
):
    plans, store_table = {}, preparation.store_table

    def capture_plan_and_store(df, path):
        plans[path.rpartition("/")[2]] = physical_plan(df)
        return store_table(df, path)

    monkeypatch.setattr(preparation, "store_table", capture_plan_and_store)
    preparation.prepare_panel(spark, sample_dir)
    for name in ("prepared_train", "prepared_test"):
        downstream_plan, cached_plan = plans[name].split("InMemoryRelation")
        assert (
            count_shuffles(downstream_plan),
            count_shuffles(cached_plan.partition("Initial Plan")[0]),
        ) == (0, 1)


def test_read_horizons_prunes_partitions(spark, sample_dir, tmp_path):
    preparation.ingest_stacked_panel(spark, sample_dir, str(tmp_path))
    plan = physical_plan(
        read_horizons(spark, f"{tmp_path}/stacked_panel", [10]), "formatted"
    )
    assert re.search(r"PartitionFilters: .*horizon#\d+ = 10", plan)


def test_upsert_does_not_shuffle_panel(spark, sample_dir):
    train, updates = (
        read_table(spark, sample_dir, name) for name in ("panel_train", "panel_updates")
    )
    assert re.search(
        "BroadcastHashJoin .* LeftAnti", physical_plan(upsert(train, updates).merged)
    )
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(get_latest_updates(updates))
    )

"""Jobs on wide tables limit peak disk and memory usage without changing their results."""

import re
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from foreloom.operators import feature_table, imputation
from foreloom.operators.feature_set import FeatureSet
from foreloom.scaling.ranks import fractional_ranks
from foreloom.scaling.sizing import SMALL_INPUT_BYTES
from foreloom.sources import tables
from tests.comparing import assert_same_rows
from tests.limits import LARGE_INPUT, settings
from tests.plans import physical_plan

HORIZONS = (1, 3)
N_ROWS = 216
# The note column pushes the training panel above this threshold; narrow tables derived from it stay below.
LARGE_PANELS = {SMALL_INPUT_BYTES.setting: 150_000}


@pytest.fixture(scope="module")
def panels_dir(tmp_path_factory):
    """Synthetic panels with three series per horizon, two raw features and a large ``note`` column as padding."""
    directory = tmp_path_factory.mktemp("panels")
    rng = np.random.default_rng(3)
    for name, steps in {"train": range(3480, 3512), "test": range(3512, 3516)}.items():
        rows = [
            {
                "id": f"{code}-{horizon}-{step}",
                "code": code,
                "sub_code": "s",
                "sub_category": "c",
            }
            | {"horizon": horizon, "ts_index": step, "note": rng.bytes(1000)}
            | {"feature_s": rng.normal(), "feature_z": rng.normal()}
            | ({"y_target": rng.normal(), "weight": 1.0} if name == "train" else {})
            for code in "abc"
            for horizon in HORIZONS
            for step in steps
        ]
        table = pa.Table.from_pylist(rows)
        fields = [
            field.with_type(pa.int32()) if field.type == pa.int64() else field
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(fields)), directory / f"panel_{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="module")
def packed(spark):
    """A single-horizon FeatureSet with three float32 features and a label equal to the last feature."""
    features = "CAST(array(id % 7, id % 5, id % 3) AS array<float>) AS features"
    columns = (
        "id",
        "1 AS horizon",
        "3400 + id AS ts_index",
        features,
        "double(id % 3) AS y_target",
        "1d AS weight",
    )
    return FeatureSet(
        spark.range(0, 200, 1, 1).selectExpr(*columns), dict.fromkeys("abc", "float")
    )


def spy_on(monkeypatch, module, name, extract):
    """Patch a function to record the result of applying ``extract`` to the first argument of each call."""
    captured, original = [], getattr(module, name)

    def wrapper(first_arg, *args):
        captured.append(extract(first_arg))
        return original(first_arg, *args)

    monkeypatch.setattr(module, name, wrapper)
    return captured


def get_input_files(df):
    return [Path(file.removeprefix("file:")) for file in df.inputFiles()]


def spy_on_narrow_copies(monkeypatch):
    """Record the files of all narrow copies, plus each copy's horizons and whether an earlier copy still exists."""
    files = []

    def inspect_copy(narrow_df):
        has_stale_files = any(file.exists() for file in files)
        files.extend(get_input_files(narrow_df))
        return {
            row.horizon for row in narrow_df.select("horizon").collect()
        }, has_stale_files

    return files, spy_on(monkeypatch, feature_table, "_peer_features", inspect_copy)


def assert_one_horizon_at_a_time(files_per_call):
    assert [{file.parent.name for file in files} for files in files_per_call] == [
        {f"horizon={h}"} for h in HORIZONS
    ]
    assert not any(file.exists() for files in files_per_call for file in files)


def test_store_parts_cleans_up_shuffle_files_and_restores_conf(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    parts = [spark.range(start, start + 5).repartition("id") for start in (0, 5)]
    stored_df = tables.store_parts(parts, f"{tmp_path}/table")
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before and spark.conf.getAll == conf_before
    assert sorted(row.id for row in stored_df.collect()) == list(range(10))


def test_stored_features_round_trip_and_support_column_pruning(packed):
    with packed.stored() as stored:
        assert_same_rows(
            stored.rows.select(*packed.rows.columns), packed.rows, tolerance=0
        )
        schema = re.search(
            "ReadSchema: (.*)", physical_plan(stored.keep(["c", "a"]).rows, "formatted")
        )[1]
        assert schema.count(":float") == 2


def test_proxy_is_fitted_without_materializing_wide_rows(
    spark, panels_dir, monkeypatch
):
    materialized_columns = spy_on(
        monkeypatch, feature_table, "materialize", lambda df: df.columns
    )
    config = feature_table.FeatureConfig(families=(feature_table.COMBINED_PROXY,))
    assert (
        "combined_proxy"
        in feature_table.build_features(
            *tables.read_panels(spark, panels_dir), config
        ).names
    )
    assert not any("features" in columns for columns in materialized_columns)


def test_large_table_medians_are_exact_without_unpivoting(spark, monkeypatch):
    rng, size = np.random.default_rng(4), 9001
    columns = {
        "rising": np.sort(rng.standard_t(2, size)),
        "tied": rng.integers(0, 3, size),
        "two halves": np.append(np.repeat([1.0, 9.0], size // 2), np.nan),
        "sparse": np.where(np.arange(size) % 2500 == 0, rng.normal(size=size), np.nan),
        "unbounded": rng.choice([-np.inf, 1.0, np.inf], size, p=[0.1, 0.2, 0.7]),
    }
    df = spark.createDataFrame(
        pa.table(columns | {"blank": pa.nulls(size, pa.float64())})
    )
    melt_calls = spy_on(monkeypatch, imputation, "melt", id)
    with settings(spark, LARGE_INPUT):
        medians = imputation.fit_medians(
            df.repartitionByRange(3, "rising"), df.columns
        ).collect()
    expected = {
        name: (np.nanmedian(values), np.isnan(values).sum())
        for name, values in columns.items()
    }
    assert {row.feature: row[1:] for row in medians} == expected | {
        "blank": (None, size)
    }
    assert not melt_calls


def test_rank_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    for n_tasks in (2 * cores, 6 * cores):
        df = spark.range(50 * n_tasks).selectExpr(
            "id", "id div 5 AS step", "double(id) AS x", "double(-id) AS y"
        )
        with settings(spark, LARGE_INPUT | {"spark.foreloom.rankedCellsPerTask": 100}):
            assert (
                fractional_ranks(
                    df, ["step"], {"up": "x", "down": "y"}
                ).rdd.getNumPartitions()
                == n_tasks
            )


@pytest.mark.parametrize("precision", ["float", "double"])
def test_zero_filled_features_are_stored_in_requested_precision(spark, precision):
    exprs = {
        "a": "0.1d",
        "b": "double('nan')",
        "c": "double(NULL)",
        "d": "double('-inf')",
        "e": "1e300d",
    }
    df = spark.range(1).selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in exprs.items())
    )
    expected = (
        [float(np.float32(0.1)), 0, 0, 0, 0]
        if precision == "float"
        else [0.1, 0, 0, 0, 1e300]
    )
    with FeatureSet.pack(df, exprs).zero_filled(precision).stored() as stored:
        assert dict(stored.rows.dtypes)["features"] == f"array<{precision}>"
        assert stored.rows.first().features == expected


def test_series_shuffle_does_not_duplicate_raw_features(spark, panels_dir):
    column_mapping = {"feature_s": "feature_al", "feature_z": "feature_am"}
    panels = (
        panel.withColumnsRenamed(column_mapping)
        for panel in tables.read_panels(spark, panels_dir)
    )
    table = feature_table.build_features(*panels, feature_table.COMPACT_FEATURES)
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput (.*\bfeatures#.*)", physical_plan(table.rows, "formatted")
    )
    assert {"feature_al_lag1", "d_al_am_lag1"} <= set(table.names)
    assert not re.search(r"\b(feature_al|feature_am|d_al_am)#", shuffle_input)

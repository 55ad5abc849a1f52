"""Tests for stored tables and prediction files: round trips, reruns and partial failures."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from foreloom.functions.frames import create_from_records
from foreloom.operators.submissions import check_prediction_file
from foreloom.plans import maintenance, maintenance_sql, preparation
from foreloom.schema import CATEGORY_KEYS
from foreloom.sources.bucketed_table import BUCKET_ROWS, BucketedTable
from foreloom.sources.keyed_table import KeyedTable
from foreloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from foreloom.sources.tables import read_table, store_table
from tests.comparing import assert_same_rows, run_sql
from tests.limits import settings


def read_rows_in_file_order(directory, *columns):
    parts = (
        pq.ParquetFile(part).read(columns).to_pylist()
        for part in sorted(directory.glob("part-*"))
    )
    return [tuple(row[name] for name in columns) for part in parts for row in part]


def test_rerun_overwrites_table_and_backs_up_previous_version(spark, tmp_path):
    store_table(spark.range(5), f"{tmp_path}/table")
    assert store_table(spark.range(2), f"{tmp_path}/table").count() == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 5


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    store_table(spark.range(5), path)
    with pytest.raises(PySparkException, match="stopped"):
        store_table(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
            path,
        )
    assert spark.read.parquet(path).count() == 5
    assert store_table(spark.range(9), path).count() == 9


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and get_shared_folder(spark).removeprefix("file:") in str(
            file
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_keyed_table_merges_idempotently_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["key"], max_revisions=3)
    changes = [
        {"a": [1, 2], "b": [3], "c": [4]},
        {"a": [5]},
        {"a": [6, 7], "d": [8]},
        {},
        {"b": [9]},
    ]
    expected = {}
    assert not table.exists()
    for revision, change in enumerate(changes):
        df = create_from_records(
            spark,
            [(key, n) for key in change for n in change[key]],
            "key string, n int",
        )
        table.merge(df, revision)
        table.merge(df, revision)
        expected |= change
        assert sorted(table.read().collect()) == sorted(
            (key, n) for key in expected for n in expected[key]
        )
    assert (tmp_path / "table" / "base=3").is_dir()
    assert sorted(table.read(before=2).collect()) == [("a", 5), ("b", 3), ("c", 4)]


def test_bucketed_table_appends_idempotently_and_compacts(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/table", ["id"], max_appends=1)
    with settings(spark, {BUCKET_ROWS.setting: 10}):
        table.create(spark.range(40))
    for revision in (1, 2, 2):
        table.append(spark.range(1), revision)
    bucket_df = table.read(table.buckets_of(spark.range(1)))
    assert bucket_df.count() < 25 and all(
        "revision=2" in file for file in bucket_df.inputFiles()
    )
    assert sorted(row.id for row in table.read(range(4)).collect()) == [
        0,
        0,
        *range(40),
    ]
    assert (
        table.read(range(4), revision=0).count() == 40 and table.read([]).count() == 0
    )


@pytest.mark.parametrize(
    ("content", "faults"),
    [
        ("id,prediction\na,1\nb,2\n", []),
        ("prediction,id\n1,a\n2,b\n", ["wrong_columns"]),
        ("id,prediction,note\na,1,x\nb,2,y\n", ["wrong_columns"]),
        ("id,guess\na,1\nb,2\n", ["wrong_columns", "null_predictions"]),
        (
            "id,prediction\na,1\nc,oops\nd,\n",
            ["wrong_row_count", "null_predictions", "missing_ids", "extra_ids"],
        ),
        ("id,prediction\na,1,5\nb,2\n", ["malformed_rows"]),
        ("id,prediction\na,1,\nb\n", ["malformed_rows", "null_predictions"]),
        ("id,prediction\n", ["wrong_row_count", "missing_ids"]),
        ("", ["wrong_columns", "wrong_row_count", "missing_ids"]),
    ],
)
def test_check_prediction_file_reports_all_validation_errors(
    spark, tmp_path, content, faults
):
    (tmp_path / "file.csv").write_text(content)
    result = check_prediction_file(
        f"{tmp_path}/file.csv",
        create_from_records(spark, [("a",), ("b",)], "id string"),
    ).first()
    assert (result.faults, result.is_valid) == (faults, not faults)


@pytest.mark.parametrize("position", range(3))
@pytest.mark.parametrize(
    ("bad_part", "fault"),
    [
        ("id,pred_raw,horizon\n{},2,1\n", "wrong_columns"),
        ("id,prediction\n{},2,5\n", "malformed_rows"),
    ],
)
def test_check_prediction_file_reads_all_part_files(
    spark, tmp_path, position, bad_part, fault
):
    for part_index, row_id in enumerate("abc"):
        content = bad_part if part_index == position else "id,prediction\n{},5"
        (tmp_path / f"part-{part_index}").write_text(content.format(row_id))
    result = check_prediction_file(
        str(tmp_path), create_from_records(spark, zip("abc"), "id string")
    ).first()
    assert (result.faults, result.is_valid) == ([fault], False)
    assert (result.min_prediction, result.max_prediction, result.mean_prediction) == (
        2,
        5,
        4,
    )


def test_stacked_panel_is_stored_in_series_order(spark, odd_dir, tmp_path):
    preparation.ingest_stacked_panel(spark, odd_dir, str(tmp_path))
    rows = read_rows_in_file_order(
        tmp_path / "stacked_panel" / "horizon=3", *CATEGORY_KEYS, "ts_index"
    )
    assert rows and rows == sorted(rows)


@pytest.mark.parametrize(
    ("narrow", "types"),
    [
        (True, ("tinyint", "smallint", "int", "float")),
        (False, ("int", "int", "int", "double")),
    ],
)
def test_prepared_panels_are_sorted_and_optionally_downcast(
    spark, odd_dir, tmp_path, narrow, types
):
    preparation.prepare_panel(spark, odd_dir, str(tmp_path), narrow)
    train, test = (
        dict(spark.read.parquet(f"{tmp_path}/prepared_{panel}").dtypes)
        for panel in ("train", "test")
    )
    assert (
        train["code_idx"],
        train["ts_index"],
        test["ts_index"],
        test["feature_a"],
    ) == types
    rows = read_rows_in_file_order(
        tmp_path / "prepared_train", *CATEGORY_KEYS, "horizon", "ts_index"
    )
    assert rows and rows == sorted(rows)


def test_time_split_stores_rows_unchanged(spark, odd_dir, tmp_path):
    preparation.time_split(spark, odd_dir, str(tmp_path), cut=40)
    train = read_table(spark, odd_dir, "panel_train")
    for name, condition in {
        "train": "ts_index <= 40",
        "validation": "ts_index > 40",
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/time_split/split_name={name}"),
            train.filter(condition),
        )


def test_invalid_updates_are_quarantined_once_with_all_reasons(
    spark, odd_dir, tmp_path
):
    maintenance.panel_upsert(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_updates").select(
        "update_id", "reason"
    )
    assert_same_rows(rejected_df, run_sql(maintenance_sql.REJECTED_UPDATES, odd_dir))
    assert {"missing_id", "missing_code,unknown_horizon"} <= {
        row.reason for row in rejected_df.collect()
    }


def test_refresh_writes_only_affected_series_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    result_df = maintenance.refresh_series_features(spark, odd_dir, str(tmp_path))
    rewritten_df = spark.read.parquet(f"{tmp_path}/series_features/base=0/revision=1")
    assert (
        0
        < rewritten_df.count()
        == result_df.filter("refreshed").count()
        < result_df.count()
    )
    rerun_df = maintenance.refresh_series_features(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        rerun_df, run_sql(maintenance_sql.REFRESHED_SERIES_FEATURES, odd_dir)
    )

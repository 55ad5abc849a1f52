"""Disk usage: model fitting and wide tables keep shuffle files small and short-lived without changing results."""

from contextlib import suppress
from pathlib import Path

import pytest
from foreloom.sources.tables import COMPACT_PARQUET_OPTIONS, store_parts
from tests.limits import settings


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def total_file_size(files):
    """Return the total file size in bytes, skipping files that Spark deletes concurrently."""
    total = 0
    for file in files:
        with suppress(FileNotFoundError):
            total += file.stat().st_size
    return total


def make_model_rows(spark, n_rows, precision="float"):
    """Generate synthetic rows with 40 features, each with its own set of 16 possible values."""
    features = f"transform(sequence(1, 40), n -> {precision}(sin(n + pmod(hash(id, n), 16) / 17))) AS features"
    columns = (
        "string(id) AS id",
        "3491 + id % 20 AS ts_index",
        features,
        "double(id) AS y_target",
        "1d AS weight",
    )
    return spark.range(0, n_rows, 1, 2).selectExpr(*columns)


def fingerprint(df):
    """Return the row count and a checksum sensitive to values, partitioning and row order."""
    hashed_df = df.selectExpr(
        "xxhash64(monotonically_increasing_id(), features, y_target, weight) AS hashed"
    )
    return hashed_df.selectExpr("count(*)", "bit_xor(hashed)")


def test_persistent_tables_compress_better_than_temporary_copies(spark, tmp_path):
    change_expr = (
        "pmod(hash(id), 40000) / 1e4 - pmod(hash(id + 1), 40000) / 1e4 AS change"
    )
    df = spark.range(0, 50_000, 1, 1).selectExpr(change_expr)
    df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(f"{tmp_path}/passing")
    assert (
        store_parts([df], f"{tmp_path}/lasting")
        .toArrow()["change"]
        .equals(df.toArrow()["change"])
    )
    persistent_bytes, temporary_bytes = (
        total_file_size((tmp_path / name).glob("*.parquet"))
        for name in ("lasting", "passing")
    )
    assert persistent_bytes < 0.99 * temporary_bytes

"""Tests for the command-line interface."""

import pytest

from foreloom.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["time_series_folds"].startswith("Lay out five folds")
    assert "tracked_features" not in descriptions and "read_panels" not in descriptions
    assert main(["jobs", "time_series_folds"]) == 0
    assert "fewer than six steps" in capsys.readouterr().out


def test_run_command_writes_result_and_tables_to_output_dir(
    spark, sample_dir, tmp_path
):
    assert (
        main(["run", "time_split", "--data", sample_dir, "--output", str(tmp_path)])
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{tmp_path}/time_split").count()
        > 0
    )


def test_check_command_passes_only_when_forecast_covers_test_panel(
    spark, sample_dir, tmp_path, capsys
):
    train_path = f"{sample_dir}/panel_train.parquet"
    test_path = f"{sample_dir}/panel_test.parquet"
    options = [
        "--file-name",
        "mine.csv",
        "--recipe",
        "past-only",
        "--horizons",
        "3",
        "--quick",
    ]
    assert (
        main(
            [
                "forecast",
                "--train",
                train_path,
                "--test",
                test_path,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    spark.read.parquet(test_path).filter("horizon = 3").write.parquet(
        f"{tmp_path}/covered"
    )
    assert (
        main(
            [
                "check",
                "--predictions",
                f"{tmp_path}/mine.csv",
                "--test",
                f"{tmp_path}/covered",
            ]
        )
        == 0
    )
    assert (
        main(["check", "--predictions", f"{tmp_path}/mine.csv", "--test", test_path])
        == 1
    )
    assert "faults: ['wrong_row_count', 'missing_ids']" in capsys.readouterr().out

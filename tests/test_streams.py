"""Streaming jobs produce the same result regardless of arrival order, batch size, restarts and replays."""

import os
import time
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from foreloom.plans import maintenance_sql, streams, streams_sql
from foreloom.plans.shared_sql import FEATURES
from foreloom.schema import SERIES_KEYS
from foreloom.sources.bucketed_table import BUCKET_ROWS, BucketedTable
from foreloom.streaming.running import Pace, for_each_batch, read_stream, run_stream
from tests.comparing import assert_same_rows, run_sql
from tests.limits import settings
from tests.odd_tables import build_edge_case_tables, write_tables

STREAMS = {
    streams.stream_panel_upsert: (streams_sql.LATEST_VERSIONS, ["panel_updates"]),
    streams.stream_label_matching: (
        streams_sql.LABEL_MATCHES,
        ["panel_updates", "oof_predictions"],
    ),
    streams.stream_skill_monitor: (streams_sql.SKILL_BY_BLOCK, ["holdout_predictions"]),
    streams.stream_target_statistics: (
        streams_sql.CATEGORY_STATISTICS,
        ["panel_train"],
    ),
    streams.stream_cross_section_stats: (
        streams_sql.CROSS_SECTION_STATISTICS,
        ["panel_test"],
    ),
    streams.stream_series_state: (streams_sql.SERIES_STATE, ["panel_test"]),
    streams.stream_postprocess_predictions: (
        streams_sql.ACCEPTED_PREDICTIONS,
        ["raw_predictions"],
    ),
}


def add_late_file(input_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Simulate late-arriving data by adding a file with a modification time 30 days before the previous file's."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"part-{part_index}.parquet")
    mtime = time.time() - part_index * timedelta(days=30).total_seconds()
    os.utime(table_dir / f"part-{part_index}.parquet", (mtime, mtime))


def delete_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output.glob("_checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(spark, job, source_names, base_dir, **options):
    """Process a random two thirds of the rows one file per batch, simulate a crash, then restart with the rest."""
    tables = build_edge_case_tables()
    data = base_dir / "data"
    output = base_dir / "output"
    write_tables(
        {name: table for name, table in tables.items() if name not in source_names},
        data,
    )
    splits = {
        name: np.array_split(np.random.default_rng(5).permutation(len(tables[name])), 3)
        for name in source_names
    }
    for name in source_names:
        add_late_file(data, name, tables[name].take(splits[name][0]))
        add_late_file(data, name, tables[name].take(splits[name][1]))
    job(spark, str(data), str(output), Pace(files_per_batch=1), **options)
    delete_last_commit(output)
    for name in source_names:
        add_late_file(data, name, tables[name].take(splits[name][2]))
    return job(spark, str(data), str(output), **options)


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """A memoized function that runs a streaming job with a restart and returns its result and output directory."""
    runs = {}

    def run(job):
        if job not in runs:
            base_dir = tmp_path_factory.mktemp(job.__name__)
            runs[job] = (
                run_with_restart(spark, job, STREAMS[job][1], base_dir),
                base_dir / "output",
            )
        return runs[job]

    return run


@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(resumed, odd_dir, job):
    result_df, _ = resumed(job)
    assert_same_rows(result_df, run_sql(STREAMS[job][0], odd_dir))


def test_invalid_updates_are_quarantined_once(spark, resumed, odd_dir):
    _, output = resumed(streams.stream_panel_upsert)
    rejected_df = spark.read.parquet(f"{output}/rejected_updates").select(
        "update_id", "reason"
    )
    assert_same_rows(rejected_df, run_sql(maintenance_sql.REJECTED_UPDATES, odd_dir))


def make_single_series(name, values):
    keys = {
        "code": "a",
        "sub_code": "b",
        "sub_category": "c",
        "horizon": 1,
        **dict.fromkeys(FEATURES),
    }
    rows = [
        keys | {"id": f"{name}{step}", "ts_index": step, "feature_al": value}
        for step, value in values.items()
    ]
    return pa.Table.from_pylist(rows, build_edge_case_tables()[name].schema)


def test_series_state_stays_bounded_and_handles_late_rows(spark, tmp_path):
    history = make_single_series(
        "panel_train",
        {2 * step: np.sin(step) if step < 1000 else None for step in range(1500)},
    )
    data = write_tables({"panel_train": history}, tmp_path / "data")
    output = tmp_path / "output"
    for new_values in ({1: 50.0, 1995: 9.0}, {2003: 4.0}, {2991: -3.0, 2995: 1.0}):
        add_late_file(
            Path(data), "panel_test", make_single_series("panel_test", new_values)
        )
        assert_same_rows(
            streams.stream_series_state(spark, data, str(output)),
            run_sql(streams_sql.SERIES_STATE, data),
        )
    assert (
        BucketedTable(spark, f"{output}/series_tails", SERIES_KEYS).read([0]).count()
        == 26
    )


@pytest.mark.parametrize(("spike", "n_ones"), [(1e30, 345), (1e110, 1230)])
def test_streaming_ewm_includes_old_outliers(spark, tmp_path, spike, n_ones):
    values = {0: spike} | dict.fromkeys(range(2, n_ones), 1.0)
    data = write_tables(
        {"panel_train": make_single_series("panel_train", values)}, tmp_path / "data"
    )
    for new_values in ({n_ones: 1.0, n_ones + 1: 1.0}, {1: -3 * spike}):
        add_late_file(
            Path(data), "panel_test", make_single_series("panel_test", new_values)
        )
        values |= new_values
        expected = pd.Series(values).sort_index().ewm(span=10).mean().iloc[-1]
        assert abs(expected - 1) > 0.1
        assert streams.stream_series_state(
            spark, data, f"{tmp_path}/out"
        ).first().al_ewm10 == pytest.approx(expected)


def test_small_batch_accesses_only_affected_bucket(spark, tmp_path):
    tables = build_edge_case_tables()
    data = write_tables({"panel_train": tables["panel_train"]}, tmp_path / "data")
    output = tmp_path / "output"
    add_late_file(
        Path(data), "panel_test", make_single_series("panel_test", {5000: 1.0})
    )
    with settings(spark, {BUCKET_ROWS.setting: 40}):
        streams.stream_series_state(spark, data, str(output))
    (bucket,) = (output / "series_tails" / "revision=1").glob("bucket=*")
    other_parts = [
        part
        for part in output.glob("series_tails/revision=0/*/part-*")
        if part.parent.name != bucket.name
    ]
    assert len(other_parts) > 2
    # Corrupt these files so that any batch that reads them fails.
    for part in [*other_parts, *output.glob("series_history/revision=0/*/part-*")]:
        part.write_bytes(b"spoilt")
    add_late_file(
        Path(data), "panel_test", make_single_series("panel_test", {5001: 2.0})
    )
    assert_same_rows(
        streams.stream_series_state(spark, data, str(output)),
        run_sql(streams_sql.SERIES_STATE, data),
    )


def test_key_that_becomes_skewed_after_first_run_is_spread_across_tasks(
    spark, tmp_path
):
    tables = build_edge_case_tables()
    data = tmp_path / "data"
    output = tmp_path / "output"
    add_late_file(
        data,
        "oof_predictions",
        pa.Table.from_pylist([{"id": "hot"}], tables["oof_predictions"].schema),
    )
    for update_ids in (range(1), range(1, 2000)):
        updates = [
            {"update_id": update_id, "id": "hot", "y_target": 1.0}
            for update_id in update_ids
        ]
        add_late_file(
            data,
            "panel_updates",
            pa.Table.from_pylist(updates, tables["panel_updates"].schema),
        )
        matches_df = streams.stream_label_matching(spark, str(data), str(output))
    row_counts = [
        pq.read_metadata(part).num_rows for part in (output / "matches").glob("part-*")
    ]
    assert matches_df.count() == sum(row_counts) == 2000 and max(row_counts) < 800


def test_long_running_stream_stops_on_failure_and_restores_conf(
    spark, odd_dir, tmp_path
):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("made-up failure")

    conf_before = spark.conf.getAll
    writer = for_each_batch(
        read_stream(spark, f"{odd_dir}/raw_predictions.parquet"), fail_batch
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_stream(spark, writer, f"{tmp_path}/table", Pace(interval="1 second"))
    assert not spark.streams.active
    assert spark.conf.getAll == conf_before


def test_series_state_is_correct_after_replaying_compaction_batch(
    spark, odd_dir, tmp_path
):
    tables = build_edge_case_tables()
    data = write_tables({"panel_train": tables["panel_train"]}, tmp_path / "data")
    output = tmp_path / "output"
    for row_indices in np.array_split(np.arange(len(tables["panel_test"])), 4):
        add_late_file(Path(data), "panel_test", tables["panel_test"].take(row_indices))
    with settings(spark, {BUCKET_ROWS.setting: 100}):
        streams.stream_series_state(spark, data, str(output), Pace(files_per_batch=1))
    assert (output / "series_tails" / "revision=4").is_dir()
    delete_last_commit(output)
    assert_same_rows(
        streams.stream_series_state(spark, data, str(output)),
        run_sql(streams_sql.SERIES_STATE, odd_dir),
    )

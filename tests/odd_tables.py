"""Small synthetic input tables that cover as many edge cases as possible."""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from foreloom.plans.shared_sql import FEATURES

NAN, INF = float("nan"), float("inf")
EDGE_CASE_STRINGS = (
    "",
    " padded ",
    'a,"b"',
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash",
    "é",
    "é",
    "～",
    "😀",
    "#",
    "null",
)

_KEY_FIELDS = dict.fromkeys(["id", "code", "sub_code", "sub_category"], pa.string())
_KEY_FIELDS |= dict.fromkeys(["horizon", "ts_index"], pa.int32())
_OUTCOME_COLUMNS = ["y_target", "weight"]

# code, sub_code, sub_category, horizon, training rows, test rows
_SERIES_SPECS = [
    ("hot", "s", "k", 1, 150, 30),
    *[("a", "s", "k", horizon, 45, 8) for horizon in (1, 3, 10, 25)],
    *[("A", "overall", "overall", horizon, 14, 3) for horizon in (1, 3, 10, 25)],
    *[(text, text, "K", 3, 2, 1) for text in EDGE_CASE_STRINGS],
    ("lone", "lone", "lone", 10, 1, 0),
    ("new", "new", "new", 25, 0, 4),
    ("a", "s", "k", 7, 4, 2),
    ("a", "s", "k", 0, 5, 0),
    ("a", "s", "k", -1, 0, 2),
]
_TRAIN_STEPS = (
    -7,
    0,
    1,
    2,
    3,
    5,
    40,
    41,
    52,
    3000,
    3001,
    3500,
    3501,
    3502,
    3550,
    3600,
    3700,
    3750,
)
_TEST_STEPS = (3750, 3751, 3752, 3760, 40_000)


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build all input tables. Only their key nullability and uniqueness constraints are guaranteed to hold."""
    rng = Random(7)
    train = _build_panel_rows(
        rng, "train", [(*spec[:4], spec[4]) for spec in _SERIES_SPECS], _TRAIN_STEPS
    )
    test = _build_panel_rows(
        rng, "test", [(*spec[:4], spec[5]) for spec in _SERIES_SPECS], _TEST_STEPS
    )
    for row, text in zip(test, EDGE_CASE_STRINGS, strict=False):
        row["id"] = text
    for row in train:
        row["feature_ce"] = None

    holdout = [
        row | {"prediction": _maybe_corrupt(rng, row["signal"] * 0.8)}
        for row in train
        if row["ts_index"] > 3000
    ]
    oof = [
        row
        | {f"pred_{m}": _maybe_corrupt(rng, row["signal"] + rng.gauss()) for m in "abc"}
        for row in train
    ]
    raw = [
        row | {"pred_raw": _maybe_corrupt(rng, row["signal"] * 4)}
        for row in [*test[:-2], *train[:5]]
    ]
    return {
        "panel_train": _build_table(train, _KEY_FIELDS, *FEATURES, *_OUTCOME_COLUMNS),
        "panel_test": _build_table(test, _KEY_FIELDS, *FEATURES),
        "panel_updates": _build_updates(rng, train),
        "holdout_predictions": _build_table(
            holdout + holdout[:1] * 40 + holdout[1:9],
            {name: _KEY_FIELDS[name] for name in ("id", "code", "horizon", "ts_index")},
            *_OUTCOME_COLUMNS,
            "prediction",
        ),
        "oof_predictions": _build_table(
            [*oof[9:], {"id": "stray"}],
            {"id": pa.string()},
            "pred_a",
            "pred_b",
            "pred_c",
        ),
        "raw_predictions": _build_table(
            [*raw, {"id": "stray", "horizon": 99, "pred_raw": INF}],
            {"id": pa.string(), "pred_raw": pa.float64(), "horizon": pa.int32()},
        ),
        "submissions": _build_submissions(rng, [row["id"] for row in test]),
    }


def write_tables(tables: Mapping[str, pa.Table], data_dir: Path) -> str:
    """Write each table to ``data_dir`` as Parquet with small row groups and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=100)
    return str(data_dir)


def _build_table(
    rows: list[dict], fields: Mapping[str, pa.DataType], *double_columns: str
) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({**fields, **dict.fromkeys(double_columns, pa.float64())})
    )


def _maybe_corrupt(rng: Random, value: float) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF, 0.0, -0.0]) if rng.random() < 0.15 else value
    )


def _build_panel_rows(
    rng: Random, id_prefix: str, series_specs: list[tuple], steps: tuple[int, ...]
) -> list[dict]:
    rows = []
    for *keys, n_rows in series_specs:
        for _ in range(n_rows):
            signal = rng.gauss()
            row = dict(
                zip(
                    _KEY_FIELDS,
                    [f"{id_prefix}-{len(rows)}", *keys, rng.choice(steps)],
                    strict=True,
                )
            )
            row |= {name: _maybe_corrupt(rng, rng.gauss()) for name in FEATURES}
            row |= {
                "signal": signal,
                "feature_al": None if keys[0] == "new" else _maybe_corrupt(rng, signal),
                "feature_k": 0.1,
                "feature_s": _maybe_corrupt(rng, float(rng.randrange(3))),
                "feature_bq": rng.choice([-1e-7, 0.0, rng.random()]),
                "feature_cg": (
                    1e6 + 0.1 if keys[3] == 10 else _maybe_corrupt(rng, rng.gauss())
                ),
                "y_target": (
                    None
                    if keys[3] == 7
                    else _maybe_corrupt(rng, signal + rng.gauss() / 2)
                ),
                "weight": _maybe_corrupt(rng, rng.choice([-0.25, 0.0, 1.0, 2.0, 7.5])),
            }
            rows.append(row)
    rng.shuffle(rows)
    return rows


def _build_updates(rng: Random, train: list[dict]) -> pa.Table:
    """Build a change feed with repeated updates per id, series key changes, null keys and duplicate records."""
    ids = (
        [train[0]["id"]] * 15
        + [row["id"] for row in train[1:12]] * 2
        + [f"late-{n}" for n in range(8)]
    )
    source_rows = [row for row in train if row["code"] != "A"]
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    updates = [
        rng.choice(source_rows)
        | {"id": row_id, "updated_at": start + timedelta(days=rng.randrange(3))}
        for row_id in ids
    ]
    updates += [updates[20] | {name: None} for name in _KEY_FIELDS] + [
        updates[21] | {"horizon": 250, "code": None}
    ]
    rng.shuffle(updates)
    updates = [
        update | {"update_id": update_id} for update_id, update in enumerate(updates)
    ]
    change_feed = updates + updates[:1] * 20 + updates[::4]
    rng.shuffle(change_feed)
    version_fields = {"update_id": pa.int64(), "updated_at": pa.timestamp("us", "UTC")}
    return _build_table(
        change_feed, version_fields | _KEY_FIELDS, *FEATURES, *_OUTCOME_COLUMNS
    )


def _build_submissions(rng: Random, ids: list[str]) -> pa.Table:
    files = {
        "good": [(row_id, 1.0) for row_id in ids],
        "Good": [(row_id, INF) for row_id in ids],
        "faulty": [
            (row_id, _maybe_corrupt(rng, 2.0))
            for row_id in [*ids[3:], *ids[5:6] * 30, None, None, "train-1"]
        ],
        "": [(None, None)],
    }
    rows = [
        {"file_name": name, "id": row_id, "prediction": value}
        for name in files
        for row_id, value in files[name]
    ]
    return _build_table(
        rows, {"file_name": pa.string(), "id": pa.string()}, "prediction"
    )

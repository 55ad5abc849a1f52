"""Data loaders and a NumPy reference metric for testing trained models."""

import numpy as np
import pandas as pd
from foreloom.schema import HORIZONS


def read_train(data_dir: str) -> pd.DataFrame:
    """Read training rows for the forecast horizons, indexed by id, and flag labelled, usable and validation rows."""
    train = pd.read_parquet(f"{data_dir}/panel_train.parquet").set_index("id")
    train = train[train.horizon.isin(HORIZONS)].copy()
    train["labelled"] = np.isfinite(train.y_target)
    train["usable"] = train.labelled & np.isfinite(train.weight) & (train.weight >= 0)
    train["validates"] = train.usable & (train.ts_index > 3500)
    return train


def read_test(data_dir: str) -> pd.DataFrame:
    """Read test rows for the forecast horizons, indexed by id."""
    test = pd.read_parquet(f"{data_dir}/panel_test.parquet").set_index("id")
    return test[test.horizon.isin(HORIZONS)]


def skill(rows: pd.DataFrame, prediction: pd.Series) -> float:
    """Compute the skill score of predictions against ``y_target``, weighted by ``weight``."""
    baseline_sse = (rows.weight * rows.y_target**2).sum()
    model_sse = (rows.weight * (rows.y_target - prediction) ** 2).sum()
    return (
        float(np.sqrt(1 - np.clip(model_sse / baseline_sse, 0, 1)))
        if baseline_sse
        else 0.0
    )

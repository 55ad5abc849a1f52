"""Boosted models learn the signal, respect early stopping and avoid label leakage."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foreloom.functions.frames import with_columns
from foreloom.models.parallel import run_in_parallel


def as_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data with label ``2 * features[0] - features[1]`` plus noise; the other features are uninformative."""
    features = "array(randn(1), randn(2), randn(3), 1d) AS features"
    df = spark.range(0, 5000, 1, 2).selectExpr(
        "id", "id AS ts_index", features, "0.5 + rand(4) AS weight"
    )
    return with_columns(
        df, {"y_target": "2 * features[0] - features[1] + randn(5) / 2"}
    )


def test_run_in_parallel_preserves_order_and_inherits_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "caller")
    try:
        results = run_in_parallel(
            spark,
            lambda item: (item, sc.getLocalProperty("spark.jobGroup.id")),
            range(12),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(item, "caller") for item in range(12)]

"""Tests for corpus jobs on sample data, comparing deterministic columns with SQL and predictions with held-out labels."""

import os

import duckdb
import pandas as pd
import pytest

from foreloom.llm import jobs, jobs_sql
from tests.comparing import assert_same_rows

SQL_BY_JOB = {
    jobs.subword_likelihood: jobs_sql.ADD_ONE_TOKEN_SCORES,
    jobs.warc_round_trip: jobs_sql.PAYLOAD_REVISITS,
    jobs.quality_verdicts: jobs_sql.BASE_QUALITY_RULES,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_deterministic_columns_match_reference_sql(spark, training_dir, job):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{training_dir}/{name}.parquet").create(name)
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, training_dir).select(*expected.column_names), expected)


def test_toxicity_accuracy_on_held_out_labels(spark, samples_dir):
    # Only the largest sample has more than a handful of toxic training documents in each language.
    data_dir = os.path.join(samples_dir, "sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert scores.score.between(0, 1).all()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_language_accuracy_on_held_out_documents(spark, training_dir):
    predictions = jobs.language_predictions(spark, training_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{training_dir}/documents.parquet")
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_license_scan_has_no_false_positives_or_negatives(spark, training_dir):
    docs = pd.read_parquet(f"{training_dir}/documents.parquet")
    results = jobs.license_scan(spark, training_dir).toPandas().merge(docs)
    mentions_license = results.text.str.contains("(?i)license|rights reserved")
    assert mentions_license.any() and (results.licenses.map(len) > 0).equals(
        mentions_license
    )

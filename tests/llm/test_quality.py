"""Document statistics and monotonic boosted trees. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foreloom.functions.frames import create_from_records
from foreloom.llm.corpus import read_input
from foreloom.llm.kernels.monotone_trees import fit_forest
from foreloom.llm.kernels.text_statistics import measure
from foreloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpora import EDGE_CASE_IDS, EDGE_CASE_ROWS, make_corpus, get_sorted_ids
from tests.plans import physical_plan

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ("a ", "a\n", "é#", " ", "\r\n", "\x0b", "\x1c", "\xa0", "a a a ")


def base_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_counts_match_python_reference(texts):
    counts = measure(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(counts[name] for name in BASE_METRICS))) == list(
        map(base_counts, texts)
    )


def test_trees_learn_interaction_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    true_labels = (
        features[:, 0] - features[:, 1] + 0.15 * np.sin(25 * features[:, 0]) > 0
    ) & (abs(features[:, 2] - 0.5) < 0.3)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.1)
    constrained, unconstrained = (
        fit_forest(features[:3000], noisy_labels[:3000], np.array(signs))
        for signs in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        (constrained.probabilities(features[3000:]) > 0.5) == true_labels[3000:]
    ).mean() > 0.9

    def compute_probability_deltas(forest, feature_index: int) -> np.ndarray:
        grids = (
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(0, 1, 80)
        )
        return np.diff([forest.probabilities(grid) for grid in grids], axis=0)

    assert (
        compute_probability_deltas(constrained, 0).min()
        >= 0
        >= compute_probability_deltas(constrained, 1).max()
    )
    assert compute_probability_deltas(unconstrained, 0).min() < 0


def test_model_rejects_low_quality_holdout_docs_that_pass_base_rules(
    spark, training_dir
):
    docs_df = read_input(spark, training_dir, "documents")
    labels_df = read_input(spark, training_dir, "labels")
    model = fit_quality_model(
        docs_df, labels_df.where("doc_id % 3 != 0"), max_examples=250
    )
    scored_pdf = (
        score_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    passed_pdf = scored_pdf[~scored_pdf.base_failed]
    assert (
        passed_pdf.kept[passed_pdf.quality == 1].mean() > 0.97
        and passed_pdf.kept[passed_pdf.quality == 0].mean() < 0.25
    )
    assert not scored_pdf.kept[scored_pdf.base_failed].any()
    assert "Exchange" not in physical_plan(drop_low_quality(docs_df, model))


def test_edge_case_rows_fall_back_to_base_rules_without_usable_labels(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df,
        create_from_records(
            spark, [(5, 1), (5, 0), (4, None)], "doc_id long, quality int"
        ),
    )
    rows = score_quality(docs_df, model).collect()
    assert get_sorted_ids(rows) == EDGE_CASE_IDS
    expected = sorted(base_counts(text or "") for _, text in EDGE_CASE_ROWS)
    assert sorted(tuple(row[name] for name in BASE_METRICS) for row in rows) == expected
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and get_sorted_ids(
        filtered_df.collect()
    ) == [2**62, 5, 5, 5, None]
    assert score_quality(make_corpus(spark, []), model).collect() == []

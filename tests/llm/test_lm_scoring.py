"""Lattice likelihoods, checked against brute-force enumeration of all segmentations."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foreloom.llm.kernels.lattice import Lattice
from foreloom.llm.lm_scoring import SubwordModel, score_likelihood
from foreloom.scaling.sizing import MAX_BROADCAST_BYTES
from tests import limits
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"aba",
    b"bb",
    b"abab",
    b" a",
    b"ka",
    b" lo",
    b"mira",
]
MODEL = SubwordModel(
    PIECES, 0.9 * np.random.default_rng(0).dirichlet(np.ones(len(PIECES))), 0.1
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(PIECES)}


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for length in range(1, min(len(word), 4) + 1):
        if word[:length] in PIECE_IDS:
            yield from (
                [PIECE_IDS[word[:length]], *rest]
                for rest in iter_segmentations(word[length:])
            )


@cache
def log10_marginal(word: bytes) -> float:
    if len(word) > 100:
        return np.log10(
            MODEL.probabilities[list(word)]
        ).sum()  # The only long test word has no multi-byte pieces.
    return math.log10(
        sum(MODEL.probabilities[path].prod() for path in iter_segmentations(word))
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=11).map(str.encode), min_size=1, max_size=6
    )
)
def test_marginals_and_expected_counts_match_brute_force(words):
    lattice = Lattice(PIECES)
    log_probs = np.log(MODEL.probabilities)
    weights = np.arange(1, len(words) + 1)
    marginals = lattice.log_marginals(pa.array(words), log_probs)
    assert marginals / math.log(10) == pytest.approx(list(map(log10_marginal, words)))
    counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        for path in iter_segmentations(word):
            np.add.at(
                counts,
                path,
                weight * MODEL.probabilities[path].prod() / 10 ** log10_marginal(word),
            )
    assert lattice.expected_counts(
        pa.array(words), weights, log_probs
    ) == pytest.approx(counts)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 2**24])
def test_edge_case_scores_are_independent_of_broadcast_threshold(
    spark, broadcast_bytes
):
    with limits.settings(spark, {MAX_BROADCAST_BYTES.setting: broadcast_bytes}):
        rows = score_likelihood(
            make_corpus(spark, EDGE_CASE_ROWS),
            MODEL,
            F.col("doc_id") > 4,
            fitting_rounds=0,
        ).collect()
    tokenized_docs = [
        (doc_id, [*re.findall(rb"\S+", (text or "").encode().lower()), None])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if (doc_id or 0) > 4
        for token in tokens
    )
    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10(counts[token] + 1) for token in tokens)
            - len(tokens) * math.log10(counts.total() + len(counts) + 1),
            sum(log10_marginal(b" " + word) for word in tokens[:-1]) - 1,
        )
        for _, tokens in tokenized_docs
    ]
    np.testing.assert_allclose(
        sorted(row[1:] for row in rows), sorted(expected), rtol=1e-9
    )


def test_fitting_favors_in_domain_text_and_ignores_non_training_rows(spark):
    model = SubwordModel.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert model.probabilities.sum() + model.end_probability == pytest.approx(1)
    rows = [
        (0, generate_text(20_000, "train")),
        (1, generate_text(50, "alike")),
        (2, "Wholly different words in English " * 2000),
    ]

    def compute_scores(input_rows: list, rounds: int) -> list[float]:
        scored_df = score_likelihood(
            make_corpus(spark, input_rows), model, F.col("doc_id") == 0, rounds
        )
        return [row.score for row in scored_df.orderBy("doc_id").collect()]

    baseline_scores = compute_scores(rows, 0)
    fitted_scores = compute_scores(rows, 2)
    assert (
        fitted_scores[1] > baseline_scores[1] and fitted_scores[2] < baseline_scores[2]
    )
    assert compute_scores(rows[:2], 2) == pytest.approx(fitted_scores[:2])


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_likelihood(make_corpus(spark, []), MODEL, F.lit(True)).collect() == []
    (row,) = score_likelihood(
        make_corpus(spark, [(1, "ab")]), MODEL, F.lit(False)
    ).collect()
    assert tuple(row) == pytest.approx((1, 2, 0, 0, 0.0, log10_marginal(b" ab") - 1))

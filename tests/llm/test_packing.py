"""Tokenization, best-fit sequence packing and lower bounds on the sequence count."""

import os
from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foreloom.functions.frames import create_from_records
from foreloom.llm.kernels.bin_packing import best_fit_decreasing, lower_bound
from foreloom.llm.packing import assemble_sequences, pack_pieces
from foreloom.llm.tokenizing import ID_TYPE, tokenize_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_lengths: tuple[int, ...]) -> int:
        n_bins, remaining = 0, 0
        for length in ordered_lengths:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def assert_gapless(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pdf.offset + sorted_pdf.length
    ).all() and end_offsets.max() <= capacity
    assert (
        packed_pdf.groupby("partition").sequence_id.transform("nunique")
        == packed_pdf.n_sequences
    ).all()
    assert (packed_pdf.lower_bound <= packed_pdf.n_sequences).all()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=6), st.sampled_from([20, 21]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [remaining for remaining in free_space if remaining >= length]
        free_space.append(
            (
                free_space.pop(free_space.index(min(candidates)))
                if candidates
                else capacity
            )
            - length
        )
    items = np.array(lengths, np.int64)
    bins, _ = best_fit_decreasing(items, capacity)
    assert sorted(capacity - np.bincount(bins, items)) == sorted(free_space)
    assert (
        sum(lengths) / capacity
        <= lower_bound(items, capacity)
        <= brute_force_min_bins(lengths, capacity)
        <= len(free_space)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(10, 34), 100) == 5
    assert lower_bound(np.array([70] * 6 + [40] * 4), 100) == 8


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_token_ids_of_edge_case_rows(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join("a" * 63)),
        (21, " ".join("a" * 64)),
        (22, "It's  3.14~ ~,\x1c'S\x85ΟΔΟΣ ́a"),
    ]
    packed_df = pack_pieces(
        tokenize_pieces(make_corpus(spark, rows), tokenizer_path(name), 64),
        64,
        partition_pieces=1000,
    )
    assert_gapless(packed_df.toPandas(), 64)
    actual = defaultdict(list)
    expected = defaultdict(list)
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        for part in sequence.pieces:
            actual[part.doc_id, part.piece].append(
                token_ids[part.offset : part.offset + part.length]
            )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 64):
            expected[doc_id, start // 64].append(token_ids[start : start + 64])
    assert actual.keys() == expected.keys() and all(
        sorted(actual[key]) == sorted(expected[key]) for key in actual
    )


def test_exchange_rounds_reduce_sequence_count_and_are_order_independent(spark):
    lengths = np.random.default_rng(0).integers(15, 60, 3000).tolist()
    pieces_df = create_from_records(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECES_SCHEMA
    )
    baseline_pdf, exchanged_pdf, repartitioned_pdf = (
        pack_pieces(df, 100, partition_pieces=60, exchange_rounds=rounds)
        .orderBy("doc_id")
        .toPandas()
        for df, rounds in (
            (pieces_df, 0),
            (pieces_df, 3),
            (pieces_df.repartition(3), 3),
        )
    )
    assert_gapless(exchanged_pdf, 100)
    assert exchanged_pdf.length.tolist() == lengths and exchanged_pdf.equals(
        repartitioned_pdf
    )
    assert exchanged_pdf.sequence_id.nunique() < baseline_pdf.sequence_id.nunique()


def test_pieces_with_duplicate_ids_avoid_skew_and_keep_extra_columns(spark):
    pieces_df = create_from_records(
        spark, [(None, 0, 30)] * 600, PIECES_SCHEMA
    ).selectExpr("*", "'own' AS row", "'old' AS offset")
    packed_pdf = pack_pieces(pieces_df, 100, partition_pieces=100).toPandas()
    assert_gapless(packed_pdf, 100)
    assert (
        len(packed_pdf) == 600
        and packed_pdf.partition.value_counts().max() < 200
        and set(packed_pdf.row) == {"own"}
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(create_from_records(spark, [(1, 0, length)], PIECES_SCHEMA), 100)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_pieces(make_corpus(spark, []), tokenizer_path()))
        ).collect()
        == []
    )

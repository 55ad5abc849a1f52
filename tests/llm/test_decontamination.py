"""Tests for suffix arrays and benchmark matching against brute-force reference implementations."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foreloom.functions.frames import create_from_records
from foreloom.llm.decontamination import drop_contaminated, find_contamination
from foreloom.llm.kernels.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    make_corpus,
    get_sorted_ids,
    generate_text,
)

ITEMS_SCHEMA = "item_id string, text string"


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(ids):
    ids = [*ids, 3]
    assert SuffixArray(np.array(ids)).order.tolist() == sorted(
        range(len(ids)), key=lambda start: ids[start:]
    )


def reference_overlap(words: list[str], items: list[list[str]], window: int) -> tuple:
    hits, matches = set(), []
    for item_id, item in enumerate(items):
        for start, offset in product(range(len(words)), range(len(item))):
            is_equal = [a == b for a, b in zip(words[start:], item[offset:])]
            if (length := [*is_equal, False].index(False)) >= min(window, len(item)):
                hits |= {
                    (str(item_id), position)
                    for position in range(start, start + length)
                }
                matches.append((start, start + length))
    longest_match = min(
        matches, key=lambda match: (match[0] - match[1], match[0]), default=None
    )
    return len(words), len({position for _, position in hits}), hits, longest_match


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 200, "block_bytes": 150}],
    ids=["whole", "in shards and blocks"],
)
def test_matches_agree_with_brute_force(spark, sizes):
    rng = random.Random(1)
    texts = [rng.choices(["a", "b", "é1"], k=rng.randint(0, 40)) for _ in range(60)]
    items = [rng.choices(["a", "b", "é1"], k=n) for n in (0, 3, 5, 6, 14, 25)] + [
        ["a"] * 9,
        ["unseen", "a"],
    ]
    docs = make_corpus(
        spark,
        [
            (i, rng.choice([" ", ",\n", "_"]).join(t).replace("a", "A"))
            for i, t in enumerate(texts)
        ],
    )
    benchmark = create_from_records(
        spark,
        [(str(i), " ".join(item)) for i, item in enumerate(items)] * 2,
        ITEMS_SCHEMA,
    )
    rows = (
        find_contamination(docs, benchmark, window=5, **sizes)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (
            row.n_words,
            row.n_hit,
            {(m.item_id, p) for m in row.matches for p in range(m.start, m.end)},
            row.longest,
        )
        for row in rows
    ]
    assert actual == [reference_overlap(words, items, 5) for words in texts]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_corpus(spark, [(1, "x one two"), (2, "three y")]).coalesce(1)
    assert (
        drop_contaminated(
            docs, create_from_records(spark, [("1", "one two three")], ITEMS_SCHEMA)
        ).count()
        == 2
    )


def test_handles_edge_cases_and_empty_inputs(spark, any_plan):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    trailing_text = " ".join(EDGE_CASE_ROWS[-2][1].split()[-10:])
    benchmark = create_from_records(
        spark,
        [(None, generate_text(16, "twice")), ("end", trailing_text), ("null", None)],
        ITEMS_SCHEMA,
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert get_sorted_ids(clean_docs.collect()) == [-7, 1, 2, 3, 4, 5, 8, None, None]
    unmatched = find_contamination(docs, benchmark.limit(0)).collect()
    assert get_sorted_ids(unmatched) == EDGE_CASE_IDS and not any(
        row.n_hit for row in unmatched
    )
    assert find_contamination(make_corpus(spark, []), benchmark).collect() == []

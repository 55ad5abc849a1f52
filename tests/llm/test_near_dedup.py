"""Order MinHash, banded alignment and near-duplicate clustering, checked against all-pairs comparison."""

import random
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreloom.functions.frames import create_from_records
from foreloom.llm import near_dedup
from foreloom.llm.components import connected_components
from foreloom.llm.kernels.order_minhash import (
    meets_alignment_threshold,
    label_occurrences,
)
from foreloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from foreloom.scaling.sizing import MAX_GROUP_ROWS
from tests import limits
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    make_corpus,
    get_sorted_ids,
    generate_words,
    generate_text,
)


def lcs_length(first: Sequence, second: Sequence) -> int:
    row = np.zeros(len(second) + 1, int)
    for item in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (np.asarray(second) == item))
        )
    return row[-1]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def apply_random_edits(words: list[str], n_edits: int, seed: object) -> list[str]:
    rng, words = random.Random(str(seed)), list(words)
    for i in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{seed}x{i}"][
            : rng.randint(0, 2)
        ]
    return words


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=25).map(np.array)] * 2)
def test_alignment_threshold_is_exact_at_lcs_similarity(first, second):
    n_matches = lcs_length(first, second)
    max_len = max(len(first), len(second))
    assert meets_alignment_threshold(
        first, second, n_matches / max_len
    ) and not meets_alignment_threshold(first, second, (n_matches + 1) / max_len)


def test_banded_alignment_is_exact_across_multiple_strips():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 30, 3000)
    second = np.insert(
        np.delete(first, rng.integers(0, 1500, 200)), rng.integers(1000, 2800, 300), 7
    )
    n_matches = lcs_length(first, second)
    for pair in ((first, second), (second, first)):
        assert meets_alignment_threshold(
            *pair, n_matches / len(second)
        ) and not meets_alignment_threshold(*pair, (n_matches + 1) / len(second))


def test_sketch_keys_depend_on_order_and_occurrence_count():
    assert len(set(label_occurrences(np.array([5, 5, 7, 5], np.uint64)))) == 4
    passages = [generate_text(200, seed) for seed in range(10)]
    texts = [
        " ".join(passages),
        " ".join(passages[:5] + ["one more"] + passages[5:]),
        " ".join(passages[::-1]),
    ]
    original, near_duplicate, reordered = SimilarityConfig().sketch(pa.array(texts))[
        "keys"
    ]
    assert (original == near_duplicate).mean() > 0.8 and (
        original == reordered
    ).mean() < 0.1


@pytest.mark.parametrize(
    "plan",
    [{}, limits.SKEWED_INPUT | {MAX_GROUP_ROWS.setting: 40}],
    ids=["small", "skewed"],
)
def test_clusters_match_all_pairs_alignment(spark, plan):
    base_words = generate_words(100, "hot")
    passage = generate_words(70, "passage")
    chain = [generate_words(100, "chain")]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 3, f"step{step}"))
    texts = [
        *(apply_random_edits(base_words, 1 + i % 7, i) for i in range(70)),
        *(passage + generate_words(10 + i, i) for i in range(50)),
        *(
            apply_random_edits(generate_words(60, f"pair{i // 2}"), i % 2 * 2, -i)
            for i in range(30)
        ),
        *chain,
        *[generate_words(30, "exact")] * 45,
        base_words[50:] + base_words[:50],
    ]
    shingles = [
        np.array([hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)])
        for words in texts
    ]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(shingles), 2)
        if np.isin(first, second).sum()
        >= (min_matches := 0.8 * max(len(first), len(second)) - 1e-9)
        and lcs_length(first, second) >= min_matches
    ]
    with limits.settings(spark, plan):
        rows = find_near_duplicates(
            make_corpus(spark, enumerate(map(" ".join, texts)))
        ).collect()
    assert {row.doc_id: row.class_id for row in rows} == reference_connected_components(
        range(len(texts)), edges
    )
    assert all(row.is_representative == (row.doc_id == row.class_id) for row in rows)


def test_large_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = near_dedup._verify

    def verify_spy(pairs_df, *args):
        candidate_counts.append(
            pairs_df.select("a.node", "b.node").toDF("a", "b").distinct().count()
        )
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    words = generate_words(150, "hot")
    rows = [(i, " ".join(apply_random_edits(words, i % 10, i))) for i in range(1000)]
    assert (
        find_near_duplicates(make_corpus(spark, rows)).where("class_id = 0").count()
        > 700
    )
    assert sum(candidate_counts) < 20 * len(rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_near_duplicate = (
        9,
        " ".join(
            apply_random_edits(EDGE_CASE_ROWS[-2][1].upper().split(), 500, "long")
        ),
    )
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, long_near_duplicate])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and get_sorted_ids(
        deduped_df.collect()
    ) == [-7, 1, 4, 5, 5, 8, 9, None]
    rows = find_near_duplicates(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    assert (
        get_sorted_ids(rows) == EDGE_CASE_IDS
        and [row.class_size for row in rows if row.class_id == 1] == [4] * 4
    )
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(2000, 2001), (2001, 2000)]
    )
    with limits.settings(spark, {MAX_GROUP_ROWS.setting: 30}):
        components_pdf = connected_components(
            create_from_records(spark, edges, "a long, b long")
        ).toPandas()
    min_node_ids = components_pdf.groupby("component").node.transform("min")
    assert dict(
        zip(components_pdf.node, min_node_ids)
    ) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

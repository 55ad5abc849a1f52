"""Substring deduplication of repeated sentence spans."""

import random

import pyarrow as pa

from foreloom.llm.kernels.sentences import split_sentences
from foreloom.llm.substring_dedup import (
    SpanRule,
    drop_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


def reference_substring_dedup(
    texts: list[list[str]], rule: SpanRule
) -> list[list[str]]:
    """Deduplicate by brute force, checking every sentence span in corpus order."""
    seen, results = set(), []
    for sentences in texts:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_chars = len("".join(span).replace(" ", ""))
                if (
                    n_chars >= rule.long_chars
                    or n_chars >= rule.min_chars
                    and len(span) >= rule.sentences
                ):
                    removed_indices |= set(range(start, end)) if span in seen else set()
                    seen.add(span)
        results.append(
            [
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            ]
        )
    return results


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    texts = [' Pi is 3.14. "Really?!"  Yes\n\nno stop', "", "一。二", " "]
    spans = split_sentences(pa.array(texts))
    sentences = [
        texts[doc_index][start:end]
        for doc_index, start, end in zip(spans.owners, spans.starts, spans.ends)
    ]
    assert sentences == [
        "Pi is 3.14. ",
        '"Really?!"  ',
        "Yes\n\n",
        "no stop",
        "一。",
        "二",
    ]


def test_deduplication_matches_brute_force(spark, any_plan):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_chars=40, long_chars=90)
    sentence_pool = [generate_text(n, n) for n in (1, 2, 3, 4, 6, 7, 8)]
    texts = [rng.choices(sentence_pool, k=rng.randint(1, 14)) for _ in range(40)]
    rows = (
        find_repeated_passages(
            make_corpus(spark, enumerate(map(" ".join, texts))), rule
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.strip() for row in rows] == [
        " ".join(retained) for retained in reference_substring_dedup(texts, rule)
    ]
    assert [row.n_removed_chars + len(row.text) for row in rows] == [
        len(" ".join(text)) for text in texts
    ]
    assert 5 < sum(bool(row.removed) for row in rows) < 40


def test_keeps_passage_in_lowest_doc_id_ignoring_case_and_whitespace(spark):
    passage = generate_text(56, "shared")
    prefix = generate_text(20, "a")
    suffix = generate_text(20, "b")
    reformatted = passage.upper().replace(". ", ".\n  ")
    rows = [(None, passage), (9, f"{prefix} {reformatted} {suffix}"), (3, passage)]
    rows += [(4, "Yes. No. Maybe."), (5, "Yes. No. Maybe.")]
    texts_by_id = {
        row.doc_id: row.text
        for row in drop_repeated_passages(make_corpus(spark, rows)).collect()
    }
    assert texts_by_id == {
        3: passage,
        9: f"{prefix} {suffix}",
        4: "Yes. No. Maybe.",
        5: "Yes. No. Maybe.",
    }


def test_detects_duplicate_passage_at_end_of_long_document(spark):
    long_text = generate_text(100_000, "long")
    passage = generate_text(56, "shared")
    row = (
        find_repeated_passages(
            make_corpus(spark, [(1, passage), (2, f"{long_text}\n{passage}")])
        )
        .filter("doc_id = 2")
        .first()
    )
    assert [tuple(span) for span in row.removed] == [
        (len(long_text) + 1, len(long_text) + 1 + len(passage))
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    assert sorted(drop_repeated_passages(docs_df).collect(), key=repr) == sorted(
        docs_df.collect(), key=repr
    )
    assert find_repeated_passages(make_corpus(spark, [])).collect() == []
    assert find_repeated_passages(make_corpus(spark, [(1, None)])).collect() == [
        (1, None, 0, [])
    ]

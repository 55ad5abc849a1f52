"""Deduplicate passages by hashing sliding windows of sentences."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from foreloom.llm.corpus import id_sort_key, row_key, sanitize_text, join_row_results
from foreloom.llm.kernels.sentences import Sentences, split_sentences
from foreloom.llm.tasks import CHUNK_BYTES, make_text_udf
from foreloom.scaling.lookup import join_shuffled
from foreloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from foreloom.sources.tables import store_table

# At this digest size, the probability of a hash collision among a trillion spans is below 1 in 100,000.
_DIGEST_BYTES = 12
_SPAN_FIELDS = "spans array<struct<digest: binary, cut: long>>, own_repeats array<long>"
_CUT_FIELDS = "text string, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that make a span of sentences eligible for deduplication.

    A span needs ``sentences`` sentences and ``min_chars`` non-whitespace characters, so short phrases like
    "Yes. No. Maybe." may repeat. A span of ``long_chars`` characters qualifies even with fewer sentences.
    """

    sentences: int = 3
    min_chars: int = 100
    long_chars: int = 170

    def _shortest_ends(self, bounds: np.ndarray) -> np.ndarray:
        min_chars_ends, long_chars_ends = (
            np.searchsorted(bounds, bounds[:-1] + n)
            for n in (self.min_chars, self.long_chars)
        )
        return np.minimum(
            np.maximum(
                np.arange(len(long_chars_ends)) + self.sentences, min_chars_ends
            ),
            long_chars_ends,
        )

    def spans(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the shortest eligible span starting at each sentence, and the shortest ending there.

        Together, these spans cover every longer span through its last sentence.
        """
        n = len(sentences.owners)
        bounds = sentences.bounds
        forward_ends = self._shortest_ends(bounds)
        backward_starts = n - self._shortest_ends(bounds[-1] - bounds[::-1])[::-1]
        starts = np.concatenate([np.arange(n), backward_starts])
        ends = np.concatenate([forward_ends, np.arange(n) + 1])
        keys = np.sort((starts * (n + 1) + ends)[(starts >= 0) & (ends <= n)])
        starts, ends = np.divmod(keys[np.diff(keys, prepend=-1) != 0], n + 1)
        in_same_text = sentences.owners[starts] == sentences.owners[ends - 1]
        return starts[in_same_text], ends[in_same_text]

    def hash_spans(self, texts: pa.Array) -> dict:
        """Return each text's distinct ``spans`` and its within-document duplicate ranges, ``own_repeats``.

        Each character range is packed into one integer as ``start << 32 | end``.
        """
        sentences = split_sentences(texts)
        first_sentences, ends = self.spans(sentences)
        span_slices = map(
            slice,
            sentences.bounds[first_sentences].tolist(),
            sentences.bounds[ends].tolist(),
        )
        digests = pa.array(
            map(xxh3_128_digest, map(sentences.letters.data.__getitem__, span_slices)),
            pa.binary(),
        )
        text_indices = sentences.owners[first_sentences]
        all_text_indices = np.arange(len(texts) + 1)
        is_duplicate = pd.Index(
            text_indices << 32 | digests.dictionary_encode().indices.to_numpy()
        ).duplicated()
        starts, ends = sentences.starts[first_sentences], sentences.ends[ends - 1]

        columns = [pc.binary_slice(digests, 0, _DIGEST_BYTES), starts << 32 | ends]
        spans = pa.StructArray.from_arrays(columns, ["digest", "cut"]).filter(
            ~is_duplicate
        )
        merged_ranges = _merge_ranges(
            *(
                (text_indices << 32 | offsets)[is_duplicate]
                for offsets in (starts, ends)
            )
        )
        (range_text_indices, starts), (_, ends) = (
            np.divmod(offsets, 2**32) for offsets in merged_ranges
        )
        return {
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(text_indices[~is_duplicate], all_text_indices), spans
            ),
            "own_repeats": pa.ListArray.from_arrays(
                np.searchsorted(range_text_indices, all_text_indices),
                starts << 32 | ends,
            ),
        }


def find_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed_chars`` and ``removed`` character ranges.

    A sentence is removed if it is in a span, as defined by ``rule``, that occurs earlier in the same text
    or under a smaller ID, ignoring case and whitespace. Rows with the same ID are not deduplicated against
    each other, so identical rows get the same result. Null and empty texts are returned unchanged.
    """
    n_removed_expr = "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS n_removed_chars"
    return _remove_duplicate_spans(docs, rule).selectExpr(
        "row.doc_id", "text", n_removed_expr, "removed"
    )


def drop_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate passages as in `find_repeated_passages`, dropping documents that become blank."""
    deduplicated = _remove_duplicate_spans(docs, rule).where("NOT emptied")
    return deduplicated.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _remove_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    remove_ranges_udf = make_text_udf(
        docs.sparkSession, _remove_text_ranges, _CUT_FIELDS, filtered=True
    )
    has_duplicates = F.col("cuts").isNotNull()
    # Texts with nothing to remove stay in the JVM, avoiding serialization to Python.
    result = remove_ranges_udf(
        F.when(has_duplicates, sanitize_text("document.text")).otherwise(""), "cuts"
    )
    return (
        join_row_results(docs, _find_duplicate_spans(docs, rule).hint("merge"), "left")
        .withColumn("result", result)
        .select(
            "row",
            "document",
            F.when(has_duplicates, F.col("result.text"))
            .otherwise(F.col("document.text"))
            .alias("text"),
            "result.removed",
            (has_duplicates & ~F.col("result.text").rlike(r"\S")).alias("emptied"),
        )
    )


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the packed ranges of duplicate spans for each row that has any, excluding first occurrences."""
    spark = docs.sparkSession
    hash_spans_udf = make_text_udf(
        spark, rule.hash_spans, _SPAN_FIELDS, CHUNK_BYTES // 8
    )
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        hashed_docs = materialize(
            docs.select(
                row_key(), hash_spans_udf(sanitize_text()).alias("found")
            ).select("row", "found.*")
        )
        spans = hashed_docs.select("row", F.inline("spans"))
        sort_key = id_sort_key("row.doc_id")
        digest_groups = spans.groupBy("digest").agg(
            F.min(sort_key).alias("first_id"), F.count("*").alias("n")
        )
        duplicate_digests = materialize(digest_groups.where("n > 1").drop("n"))
        duplicate_spans = join_shuffled(
            spans, duplicate_digests, ["digest"], "row", "inner"
        ).where(sort_key > F.col("first_id"))
        cuts = duplicate_spans.select("row", "cut").union(
            hashed_docs.select("row", F.explode("own_repeats"))
        )
        return store_table(
            cuts.groupBy("row").agg(F.collect_set("cut").alias("cuts")), path
        )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_range = starts > np.append(-1, running_max_end)[:-1]
    return starts[is_new_range], running_max_end[np.roll(is_new_range, -1)]


def _remove_text_ranges(texts: pa.Array, cuts: pa.Array) -> dict:
    cleaned_texts = [""] * len(texts)
    removed_ranges = [[] for _ in range(len(texts))]
    for row in compress(range(len(texts)), cuts.is_valid().to_pylist()):
        packed_ranges = np.sort(cuts[row].values.to_numpy())
        starts, ends = (
            offsets.tolist()
            for offsets in _merge_ranges(*np.divmod(packed_ranges, 2**32))
        )
        text = texts[row].as_py()
        cleaned_texts[row] = "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        removed_ranges[row] = list(zip(starts, ends))
    return {"text": cleaned_texts, "removed": removed_ranges}

"""Detect benchmark contamination in a corpus with per-shard suffix arrays, and drop contaminated documents."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreloom.llm.corpus import row_key, sanitize_text, join_row_results
from foreloom.llm.kernels.suffix_array import NO_MATCH, SuffixArray
from foreloom.llm.kernels.words import (
    Words,
    to_binary_array,
    concat_ranges,
    split_words,
    to_byte_buffer,
)
from foreloom.llm.tasks import CHUNK_BYTES, make_text_udf
from foreloom.scaling.lookup import join_materialized
from foreloom.scaling.sizing import with_join_hint
from foreloom.sources.scratch import materialize

BLOCK_BYTES = 8 * 2**20

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map all other bytes to a space (word separator).
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

_MATCHED_WORD_COUNT_SQL = """aggregate(
    matches,
    struct(0L AS n, 0L AS end),
    (seen, m) -> struct(
        seen.n + greatest(m.end - greatest(m.start, seen.end), 0) AS n, greatest(seen.end, m.end) AS end
    ),
    seen -> seen.n
)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched word count), ``matches`` and ``longest`` for each row.

    The benchmark has ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII
    characters, with A to Z lowercased. A match requires ``window`` consecutive words of an item, or
    the whole item if it is shorter. ``matches`` lists the word ranges covered by each item's matches.
    ``longest`` is the longest verbatim match (the first one on a tie), or null if there is none.

    A suffix array is built for each shard of about ``shard_bytes`` and searched for every suffix of
    every item. A benchmark larger than ``block_bytes`` is broadcast in blocks, with one pass per block.

    Null and empty texts have no words and never match. Duplicate documents are preserved, duplicate
    items count once, and items with a null id are matched normally.
    """
    results = _search_corpus(docs, benchmark, window, shard_bytes, block_bytes)
    return results.selectExpr(
        "row.doc_id",
        "n_words",
        f"{_MATCHED_WORD_COUNT_SQL} AS n_hit",
        "matches",
        "longest",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match."""
    results = _search_corpus(docs, benchmark, window, CHUNK_BYTES, block_bytes)
    contaminated_keys = materialize(
        results.filter("longest IS NOT NULL").select("row").distinct()
    )
    return join_row_results(
        docs, with_join_hint(contaminated_keys), "left_anti"
    ).select("document.*")


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    spark = docs.sparkSession
    id_type = benchmark.select("item_id").dtypes[0][1]
    schema = (
        f"n_words long, matches array<struct<start: long, end: long, item_id: {id_type}>>, "
        "longest struct<start: long, end: long>"
    )

    def search_block(block: pa.Table, condition: str) -> DataFrame:
        item_ids, item_texts = (column.combine_chunks() for column in block.columns)
        items_bc = spark.sparkContext.broadcast((item_ids, _words(item_texts)))
        search_udf = make_text_udf(
            spark,
            lambda texts: _search_shard(texts, *items_bc.value, window),
            schema,
            shard_bytes,
            filtered=True,
        )
        results = docs.select(row_key(), search_udf(sanitize_text()).alias("found"))
        materialized_df = materialize(
            results.select("row", "found.*").filter(condition)
        )
        items_bc.destroy()
        return materialized_df

    blocks = _blocks(benchmark, block_bytes)
    first_df = search_block(next(blocks), "true")
    other_dfs = [search_block(block, "longest IS NOT NULL") for block in blocks]
    if not other_dfs:
        return first_df
    matched_df = reduce(
        DataFrame.union, other_dfs, first_df.filter("longest IS NOT NULL")
    ).distinct()
    merged_df = matched_df.groupBy("row").agg(
        F.expr("array_sort(flatten(collect_list(matches))) AS matches"),
        F.expr(
            "min_by(longest, struct(longest.start - longest.end, longest.start)) AS longest"
        ),
    )
    joined_df = join_materialized(
        first_df.select("row", "n_words"), materialize(merged_df), ["row"], "row"
    )
    return joined_df.withColumn("matches", F.coalesce("matches", F.array()))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect benchmark items in hash-partitioned blocks of at most ``block_bytes``, excluding each block's largest."""
    items = materialize(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    )
    item_bytes = (
        F.octet_length("text") + F.octet_length(F.concat_ws("", "item_id")) + 16
    )
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.selectExpr("coalesce(max(size), 0)").first()[0]
        if max_size <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        n_blocks = n_blocks * max_size // block_bytes + 1


def _words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffer(texts)
    return split_words(
        to_binary_array(
            data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), offsets
        ).view(pa.large_string())
    )


def _search_shard(
    texts: pa.Array, item_ids: pa.Array, item_words: Words, window: int
) -> dict:
    words = _words(texts)
    # Append a unique separator to each text so that matches cannot cross document boundaries.
    index = SuffixArray(
        np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + np.arange(len(texts))
        )
    )
    text_starts = words.bounds + np.arange(len(texts) + 1)
    query_ids = (
        pc.index_in(item_words.values, words.vocabulary).fill_null(NO_MATCH).to_numpy()
    )
    suffix_to_item = np.repeat(np.arange(len(item_ids)), item_words.counts + 1)
    min_lengths = np.minimum(item_words.counts, window)

    longest_by_start = np.zeros(text_starts[-1], np.int64)
    windows = [np.empty((2, 0), np.int64)]
    for length, suffixes, low, high in index.search_suffixes(
        np.insert(query_ids, item_words.bounds[1:], NO_MATCH)
    ):
        hits = np.stack([suffix_to_item[suffixes], low, high - low])
        item, first_rank, count = np.unique(
            hits[:, min_lengths[hits[0]] == length], axis=1
        )
        windows.append(
            np.stack(
                [np.repeat(item, count), index.order[concat_ranges(first_rank, count)]]
            )
        )
        first_rank, count = np.unique(hits[1:, min_lengths[hits[0]] <= length], axis=1)
        longest_by_start[index.order[concat_ranges(first_rank, count)]] = length

    item, start, end = _merge_windows(*np.concatenate(windows, axis=1), min_lengths)
    match_bounds = np.searchsorted(start, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(match_bounds))
    matches = pa.StructArray.from_arrays(
        [start - shift, end - shift, item_ids.take(item)], ["start", "end", "item_id"]
    )
    longest = [None] * len(texts)
    for text_idx in np.flatnonzero(np.diff(match_bounds)):
        lengths = longest_by_start[text_starts[text_idx] : text_starts[text_idx + 1]]
        longest[text_idx] = (lengths.argmax(), lengths.argmax() + lengths.max())
    return {
        "n_words": words.counts,
        "matches": pa.ListArray.from_arrays(match_bounds, matches),
        "longest": longest,
    }


def _merge_windows(
    item: np.ndarray, start: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping or adjacent windows into (item, start, end) ranges, sorted by start."""
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    end = start + lengths[item]
    is_range_start = (np.diff(item, prepend=-1) != 0) | (start > np.roll(end, 1))
    merged = np.stack(
        [item[is_range_start], start[is_range_start], end[np.roll(is_range_start, -1)]]
    )
    return merged[:, np.argsort(merged[1], kind="stable")]

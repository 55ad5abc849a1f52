"""Tokenize documents with a pretrained tokenizer and split them into pieces that fit the sequence length."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foreloom.llm.corpus import sanitize_text
from foreloom.llm.kernels.words import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from foreloom.llm.tasks import make_text_udf

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 * 2**20
_ENCODE_BATCH_SIZE = 256
_SENTINEL = "~"
_WHITESPACE_PROBE = " Two  words,\tand it's\n\n12 more !\r\n"


class _CachingEncoder:
    """Tokenizer wrapper that encodes and caches individual words if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.string()), self._encode([])
        self._by_word = (
            self._encode([_WHITESPACE_PROBE]).flatten()
            == self._encode(_WHITESPACE_PROBE.split()).flatten()
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
            ids += [encoding.ids for encoding in batch]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> Iterator[pa.ListArray]:
        """Encode each batch of words as one sentinel-delimited string to halve the cost, then split on the sentinel."""
        sentinel_ids = self._encode([_SENTINEL]).flatten().to_numpy()
        for batch in batched(words, _ENCODE_BATCH_SIZE):
            ids = (
                self._encode([f" {_SENTINEL} ".join([*batch, ""])]).flatten().to_numpy()
            )
            sentinel_idx = np.flatnonzero(np.isin(ids, sentinel_ids))
            if len(sentinel_ids) == 1 and len(sentinel_idx) == len(batch):
                yield pa.ListArray.from_arrays(
                    np.append(0, sentinel_idx - np.arange(len(sentinel_idx))),
                    np.delete(ids, sentinel_idx),
                )
            else:
                yield self._encode(list(batch))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        if not self._by_word:
            ids = self._encode(texts.to_pylist())
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        words = split_words(texts.cast(pa.string()))
        vocab_idx = pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        uncached_words = words.vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_words(uncached_words.to_pylist())]
        )
        ids = self._ids.take(cache_idx).take(words.ids)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` token offset, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields only that token.
    Only documents longer than ``max_tokens`` are split, and every piece except the last is full length.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows produce duplicate pieces.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    def tokenize_and_split(texts: pa.Array) -> dict:
        ids, offsets = _get_encoder(definition.value)(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(
            ID_TYPE, copy=False
        )
        n_pieces = np.diff(offsets) // max_tokens + 1
        starts = (
            np.repeat(offsets[:-1] + np.arange(len(texts)), n_pieces)
            + concat_ranges(0, n_pieces) * max_tokens
        )
        pieces = to_binary_array(
            ids_with_eos, np.append(starts, len(ids_with_eos)) * ID_TYPE.itemsize
        )
        return {"pieces": pa.ListArray.from_arrays(counts_to_offsets(n_pieces), pieces)}

    pieces = make_text_udf(spark, tokenize_and_split, "pieces array<binary>")(
        sanitize_text()
    )["pieces"]
    return docs.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {max_tokens} AS start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )

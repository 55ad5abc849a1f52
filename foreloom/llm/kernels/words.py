"""Vectorized word tokenization, hashing and flat-array helpers for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXING_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Words":
        """Build an instance from the list array returned by an Arrow split function."""
        return cls(lists.flatten(), lists.offsets.to_numpy().astype(np.int64))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[self.ids]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return segment_sums(word_values, self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return Words.from_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of the texts and the offsets of each text within it."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    """Stack byte slices as the columns of a matrix, padded to the longest slice."""
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.intp(pad_value),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each consecutive segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in _MIXING_STEPS:
        mixed = (mixed ^ (mixed >> shift)) * multiplier
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of ``size`` words starting at each word. Windows at the end are truncated."""
    windows = hashes.copy()
    for offset in range(1, size):
        windows *= GOLDEN_GAMMA
        windows[:-offset] += hashes[offset:]
    return windows

"""Order MinHash sketches (Marçais et al., 2019) and banded alignment over word shingles."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreloom.llm.kernels.words import GOLDEN_GAMMA, mix64, split_words, window_hashes

_CELLS_PER_STEP = 2**20
_ROWS_PER_STRIP = 512


def shingle_sequences(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's hashed shingles of ``size`` lowercased words. Shorter texts produce a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size), 0)
    shingles = window_hashes(padded, size)
    for start, count in zip(
        (words.bounds[:-1] + size * np.arange(len(texts))).tolist(),
        words.counts.tolist(),
    ):
        yield shingles[start : start + max(count - size + 1, 1)]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Rehash each shingle with its occurrence index so that repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles))
    sorted_shingles = shingles[order]
    run_starts = np.where(
        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1]), positions, 0
    )
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = positions - np.maximum.accumulate(run_starts)
    return mix64(shingles + occurrence_indices * GOLDEN_GAMMA)


class OrderMinHasher:
    """Computes ``n_keys`` keys per text, each from a permutation's ``shingles_per_key`` smallest shingles in text order."""

    def __init__(self, n_keys: int, shingles_per_key: int):
        multipliers = mix64(np.arange(n_keys * (shingles_per_key + 1))).reshape(
            n_keys, -1
        ) | np.uint64(1)
        self._permutations = multipliers[:, :1].astype(np.uint32)
        self._place_factors = multipliers[:, 1:]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        n_keys = len(self._permutations)
        shingles_per_key = min(self._place_factors.shape[1], len(hashes))
        positions = np.empty((n_keys, shingles_per_key), np.intp)
        hashes32 = hashes.astype(np.uint32)
        batch_size = max(_CELLS_PER_STEP // len(hashes), 1)
        for start in range(0, n_keys, batch_size):
            ranks = self._permutations[start : start + batch_size] * hashes32
            for i in range(shingles_per_key):
                positions[start : start + batch_size, i] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        positions.sort(axis=1)
        return (hashes[positions] * self._place_factors[:, :shingles_per_key]).sum(
            axis=1
        )


def meets_alignment_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Check whether the longest common subsequence covers at least a ``threshold`` fraction of the longer sequence."""
    min_matches = math.ceil(threshold * max(len(left), len(right)) - 1e-9)
    # Drop shingles missing from the other side (they never match), then trim the common prefix and suffix (they always do).
    left, right = left[_is_in(left, right)], right[_is_in(right, left)]
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = int(
            np.argmin(np.append(left[:min_length] == right[:min_length], False))
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
        min_matches = min_matches - prefix_length
    return (
        min_matches <= 0
        or min_matches <= min(len(left), len(right))
        and _banded_lcs_length(left, right, min_matches) >= min_matches
    )


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _banded_lcs_length(rows: np.ndarray, columns: np.ndarray, min_matches: int) -> int:
    """Return the LCS length within the diagonal band containing every alignment with at least ``min_matches`` matches.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): each DP row is a bit vector in which a
    zero marks a column that adds a match. The band advances once per strip of rows.
    """
    row_bits = 0
    low = 0
    high = 0
    matches_before_band = 0
    for strip_start in range(0, len(rows), _ROWS_PER_STRIP):
        strip = rows[strip_start : strip_start + _ROWS_PER_STRIP]
        n_dropped = max(strip_start - (len(rows) - min_matches), 0) - low
        n_added = (
            min(strip_start + len(strip) + len(columns) - min_matches, len(columns))
            - high
        )
        row_bits |= ((1 << n_added) - 1) << (high - low)
        matches_before_band += (
            n_dropped - (row_bits & ((1 << n_dropped) - 1)).bit_count()
        )
        row_bits = row_bits >> n_dropped
        low = low + n_dropped
        high = high + n_added

        band = columns[low:high]
        band_mask = (1 << (high - low)) - 1
        match_masks = {}
        for shingle in strip.tolist():
            if shingle not in match_masks:
                match_masks[shingle] = int.from_bytes(
                    np.packbits(band == shingle, bitorder="little").tobytes(), "little"
                )
            matched = row_bits & match_masks[shingle]
            row_bits = ((row_bits + matched) | (row_bits - matched)) & band_mask
    return matches_before_band + high - low - row_bits.bit_count()

"""Vectorized sentence splitting for batches of texts."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foreloom.llm.kernels.words import counts_to_offsets

_STOP, _FULL_WIDTH_STOP, _CLOSER, _SPACE, _LINE_BREAK = range(1, 6)
_PUNCTUATION_BY_KIND = {
    _STOP: ".!?…",
    _FULL_WIDTH_STOP: "。！？",
    _CLOSER: "\"'”’»)]",
    _LINE_BREAK: "\n",
}
_TABLE_SIZE = 2**16


class Sentences(NamedTuple):
    """Sentence ``i`` spans characters ``starts[i]`` to ``ends[i]`` of text ``owners[i]``, including trailing whitespace.

    ``letters[bounds[i]:bounds[i + 1]]`` holds its code points, lowercased and with whitespace removed.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at line breaks and terminal punctuation.

    Full-width terminators always end a sentence. Other terminators must be followed by whitespace,
    optionally after closing quotes or brackets.
    """
    strings = texts.to_pylist()
    text_starts = counts_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
    code_points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.int32)
    kind_table, lowercase_deltas = _build_char_tables()
    kinds = kind_table.take(code_points, mode="clip")

    candidate_breaks = np.flatnonzero(kinds == _STOP) + 1
    active = np.arange(len(candidate_breaks))
    while len(active := active[kinds[candidate_breaks[active]] == _CLOSER]):
        candidate_breaks[active] += 1
    hard_breaks = (
        np.flatnonzero((kinds == _FULL_WIDTH_STOP) | (kinds == _LINE_BREAK)) + 1
    )
    breaks = np.sort(
        np.concatenate(
            [[0], hard_breaks, candidate_breaks[kinds[candidate_breaks] >= _SPACE]]
        )
    )

    non_space_indices = np.flatnonzero(kinds < _SPACE)
    offsets = np.searchsorted(non_space_indices, breaks)
    offsets = offsets[np.diff(offsets, prepend=-1) != 0]
    starts = non_space_indices[offsets[:-1]]
    chars = code_points[non_space_indices]
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(code_points))[1:], text_starts[text_indices + 1] - 1
    )
    chars += lowercase_deltas.take(chars, mode="clip")
    return Sentences(
        text_indices,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        chars,
        offsets,
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character kind and to the delta that lowercases it."""
    characters = list(map(chr, range(_TABLE_SIZE)))
    kinds = np.fromiter(map(str.isspace, characters), np.uint8) * _SPACE
    for kind, punctuation in _PUNCTUATION_BY_KIND.items():
        kinds[list(map(ord, punctuation))] = kind
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.int32
    )
    return kinds, lowercase - np.arange(_TABLE_SIZE, dtype=np.int32)

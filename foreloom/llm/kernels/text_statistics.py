"""Per-document text statistics for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreloom.llm.kernels.words import (
    Words,
    concat_ranges,
    mix64,
    segment_sums,
    split_words,
    to_byte_buffer,
    window_hashes,
)

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before them",
    "n_capital_words": "words in capitals",
    "n_plain_words": "words of letters alone",
    "n_short_words": "words of up to three characters",
    "n_digits": "ASCII digits",
    "n_exclamations": "exclamation and question marks",
}
_NGRAM_SIZE = 5


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text, without truncation."""
    words = split_words(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    data, offsets = to_byte_buffer(words.vocabulary)
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.values), ""))
    n_lines = lines.totals(has_word)

    def sum_by_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return words.totals(np.asarray(vocab_values)[words.ids])

    def count_chars(characters: bytes) -> np.ndarray:
        return sum_by_text(
            segment_sums(np.isin(np.arange(256), list(characters))[data], offsets)
        )

    return {
        "n_words": words.counts,
        "word_chars": sum_by_text(lengths),
        "n_symbols": count_chars(b"#*$%&|<>"),
        "n_dup_lines": n_lines - _count_distinct(_keys(lines)[has_word], len(texts)),
        "n_repeat_words": words.totals(_repeated_ngram_mask(words)),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct(_keys(words), len(texts)),
        "n_stutters": words.totals(np.diff(_keys(words), prepend=-1) == 0),
        "n_capital_words": sum_by_text(pc.utf8_is_upper(words.vocabulary)),
        "n_plain_words": sum_by_text(pc.utf8_is_alpha(words.vocabulary)),
        "n_short_words": sum_by_text(lengths <= 3),
        "n_digits": count_chars(b"0123456789"),
        "n_exclamations": count_chars(b"!?"),
    }


def _keys(words: Words) -> np.ndarray:
    return words.owners << 32 | words.ids


def _count_distinct(keys: np.ndarray, n_texts: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return np.bincount(
        sorted_keys[np.diff(sorted_keys, prepend=-1) != 0] >> 32, minlength=n_texts
    )


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - _NGRAM_SIZE + 1, 0)
    )
    ngram_hashes = window_hashes(mix64(_keys(words)), _NGRAM_SIZE)[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.values), bool)
    for offset in range(_NGRAM_SIZE):
        mask[repeated_starts + offset] = True
    return mask

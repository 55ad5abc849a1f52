"""Marginalize over all segmentations of a word into subword pieces."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from foreloom.llm.kernels.words import to_padded_matrix, to_byte_buffer

_PADDING = 256
_ALPHABET_SIZE = 257
_BYTES_PER_BLOCK = 2**17


class Lattice:
    """A byte trie of pieces with vectorized word lookup. The vocabulary must include every single byte."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [
                states[prefix[:-1]] * _ALPHABET_SIZE + prefix[-1]
                for prefix in prefixes
                if prefix
            ]
        )
        self._no_piece = len(pieces)
        self._padding_piece = len(pieces) + 1
        self._piece_at = np.full(len(states), self._no_piece, np.int32)
        self._piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def log_marginals(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        marginals = np.empty(len(words))
        for word_indices, edges in self._blocks(words):
            marginals[word_indices] = _forward(edges, log_probs)[0][-1]
        return marginals

    def expected_counts(
        self, words: pa.Array, weights: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its posterior probability."""
        counts = np.zeros(self._padding_piece + 1)
        for word_indices, edges in self._blocks(words):
            log_alpha, edge_scores = _forward(edges, log_probs)
            edge_counts = np.exp(edge_scores - log_alpha[:, None])
            length, max_piece_length, batch_size = edges.shape
            node_counts = np.zeros((max_piece_length + length, batch_size))
            node_counts[-1] = weights[word_indices]
            for end in reversed(range(length)):
                edge_counts[end] *= node_counts[end + max_piece_length]
                node_counts[end : end + max_piece_length] += edge_counts[end]
            counts += np.bincount(edges.ravel(), edge_counts.ravel(), len(counts))
        return counts[: self._no_piece]

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket words by length and yield the word indices and lattice edges of each batch."""
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        buckets = np.ceil(4 * np.log2(lengths))
        for bucket in np.unique(buckets):
            bucket_indices = np.flatnonzero(buckets == bucket)
            batch_size = max(_BYTES_PER_BLOCK // lengths[bucket_indices].max(), 1)
            for word_indices in np.split(
                bucket_indices, range(batch_size, len(bucket_indices), batch_size)
            ):
                yield word_indices, self._edges(
                    to_padded_matrix(
                        data, offsets[word_indices], lengths[word_indices], _PADDING
                    )
                )

    def _edges(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Return the ids of the pieces ending at each byte, indexed by position, descending piece length and word."""
        flat = byte_matrix.ravel()
        batch_size = byte_matrix.shape[1]
        positions = np.arange(flat.size)
        states = np.zeros(flat.size, np.int64)
        ids_by_length = []
        while len(positions):
            states = (
                self._steps.get_indexer(states * _ALPHABET_SIZE + flat[positions]) + 1
            )
            ids_by_length.append(np.full(flat.size, self._no_piece, np.int32))
            ids_by_length[-1][positions] = self._piece_at[states]
            active = (states > 0) & (positions + batch_size < flat.size)
            positions = positions[active] + batch_size
            states = states[active]
        ids_by_length[0][flat == _PADDING] = self._padding_piece
        return np.stack(
            [
                piece_ids.reshape(byte_matrix.shape)
                for piece_ids in reversed(ids_by_length)
            ],
            axis=1,
        )


def _forward(edges: np.ndarray, log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward log probability of every prefix, in total and per final piece. Padding has zero cost."""
    length, max_piece_length, batch_size = edges.shape
    edge_scores = np.concatenate([log_probs, [-np.inf, 0.0]])[edges]
    log_alpha = np.full((max_piece_length + length, batch_size), -np.inf)
    log_alpha[max_piece_length - 1] = 0.0
    for end in range(length):
        edge_scores[end] += log_alpha[end : end + max_piece_length]
        np.logaddexp.reduce(edge_scores[end], out=log_alpha[end + max_piece_length])
    return log_alpha[max_piece_length:], edge_scores

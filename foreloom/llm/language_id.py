"""Language identification with a recurrent network that classifies every byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreloom.llm.corpus import bounded_sample, sanitize_text
from foreloom.llm.kernels.gru import PADDING, Network, train
from foreloom.llm.kernels.words import to_padded_matrix, concat_ranges, to_byte_buffer
from foreloom.llm.tasks import make_text_udf

UNDETERMINED = "und"
WINDOW_BYTES = 96

_INFERENCE_BATCH_SIZE = 1536
_TRAIN_BATCH_SIZE = 64
_MIN_REPORTED_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier network and its class labels."""

    network: Network
    languages: list[str]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each text, mean-pooled over all its bytes.

        Texts are split into consecutive windows of the size used in training, so the cost per byte does
        not grow with text length.
        """
        data, offsets = to_byte_buffer(texts)
        sizes = np.diff(offsets)
        n_windows = -(-sizes // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + concat_ranges(0, n_windows) * WINDOW_BYTES
        lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            tokens = to_padded_matrix(data, starts[batch], lengths[batch], PADDING)
            probs = self.network.label_positions(tokens) * (tokens != PADDING)
            np.add.at(sums, text_indices[batch], probs.sum(axis=1).T)
        return np.minimum(sums / np.maximum(sizes, 1)[:, None], 1)

    def predict(self, texts: pa.Array) -> dict:
        """Return each text's most likely language, its score, and all shares of at least `_MIN_REPORTED_SHARE`."""
        languages = np.array(self.languages)
        probs = self.pool(texts)
        probs[:, languages == UNDETERMINED] = 0
        text_indices, lang_indices = np.nonzero(probs >= _MIN_REPORTED_SHARE)
        shares = pa.StructArray.from_arrays(
            [languages[lang_indices], probs[text_indices, lang_indices]],
            ["lang", "share"],
        )
        return {
            "lang_pred": np.where(
                probs.any(axis=1), languages[probs.argmax(axis=1)], UNDETERMINED
            ),
            "score": probs.max(axis=1),
            "shares": pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), shares
            ),
        }


def fit_language_model(
    docs_df: DataFrame,
    max_examples: int = 20_000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using one pseudo-random window from each of up to ``max_examples`` documents.

    Rows with no language label or no letters are skipped. If no rows remain, the model always predicts
    `UNDETERMINED`. Increase ``hidden_size`` and ``steps`` for many or closely related languages.
    """
    labelled_df = docs_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(_has_letter(F.col("text")))
    start_expr = f"1 + pmod(xxhash64(text), greatest(octet_length(text) - {WINDOW_BYTES - 1}, 1))"
    windows_df = labelled_df.filter(F.col("lang") != UNDETERMINED).selectExpr(
        "lang", f"substring(binary(text), int({start_expr}), {WINDOW_BYTES}) AS excerpt"
    )
    sample = bounded_sample(windows_df, max_examples).toArrow()
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel(Network.random(hidden_size, 1, rng), [UNDETERMINED])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = Network.random(hidden_size, len(languages), rng)
    train(
        network,
        _generate_training_batches(sample["excerpt"].combine_chunks(), labels, rng),
        steps,
    )
    return LanguageModel(network, languages.tolist())


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its pooled probability as ``score``, and per-language ``shares`` for each row.

    Texts that are null or contain no letters are `UNDETERMINED` with a score of 0. Ties are broken
    alphabetically. Each row is scored independently on its full text, so duplicate rows are preserved.
    """
    schema = "lang_pred string, score double, shares array<struct<lang: string, share: double>>"
    predict_udf = make_text_udf(docs_df.sparkSession, model.predict, schema)
    text = F.when(_has_letter(sanitize_text()), sanitize_text()).otherwise("")
    return docs_df.select("doc_id", predict_udf(text).alias("language")).select(
        "doc_id", "language.*"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _generate_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield class-balanced batches, randomly truncating some examples to mimic short texts and final windows."""
    data, offsets = to_byte_buffer(excerpts)
    sizes = np.diff(offsets)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(len(labels), _TRAIN_BATCH_SIZE, p=weights / weights.sum())
        lengths = np.minimum(
            sizes[indices], rng.integers(4, 3 * WINDOW_BYTES, _TRAIN_BATCH_SIZE)
        )
        yield to_padded_matrix(data, offsets[indices], lengths, PADDING), labels[
            indices
        ]

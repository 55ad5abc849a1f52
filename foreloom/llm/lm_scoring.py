"""Score texts with a subword unigram model, marginalizing over all segmentations.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices. Each
distinct word in the corpus is therefore scored once, and a text's score is the sum over its words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreloom.llm.corpus import sanitize_text
from foreloom.llm.kernels.lattice import Lattice
from foreloom.llm.kernels.words import Words, counts_to_offsets, split_words
from foreloom.llm.tasks import CHUNK_BYTES, iter_chunks, ship_package, make_text_udf
from foreloom.scaling.lookup import join_materialized
from foreloom.scaling.sizing import MAX_BROADCAST_BYTES
from foreloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from foreloom.sources.tables import store_table

_CHUNK_BYTES = 2 * CHUNK_BYTES
_WORD_SCORE_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class SubwordModel:
    """Subword pieces, their probabilities and the end-of-text probability. A leading space marks a word start."""

    pieces: list[bytes]
    probabilities: np.ndarray
    end_probability: float

    @classmethod
    def from_sentencepiece(
        cls, path: str, end_probability: float = 1e-3
    ) -> "SubwordModel":
        """Load a SentencePiece vocabulary and its scores, adding any missing bytes at the lowest piece probability.

        Unigram vocabularies store log probabilities. BPE vocabularies store ranks, which are converted
        to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (ranks + 1) if np.all(scores == scores.round()) else np.exp(scores)
        )
        pieces = (processor.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        weight_by_piece = {bytes([byte]): weights.min() for byte in range(256)} | dict(
            zip(pieces, weights, strict=True)
        )
        all_weights = np.array(list(weight_by_piece.values()))
        return cls(
            list(weight_by_piece),
            all_weights / all_weights.sum() * (1 - end_probability),
            end_probability,
        )


def score_likelihood(
    docs: DataFrame, model: SubwordModel, training: Column, fitting_rounds: int = 2
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the marginal log10 probability of its full text.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    The model's probabilities are first fitted to the rows where ``training`` is true, using
    ``fitting_rounds`` expectation-maximization (EM) iterations with a fixed vocabulary; 0 skips fitting.

    ``base_score`` is a word-level baseline with add-one smoothing. ``n_known`` is how many of a text's
    ``n_tokens`` appear in the training rows, which contain ``train_tokens`` tokens in total.

    Null and empty texts consist of only the end token. Duplicate rows are counted and returned once
    per occurrence. Rows where ``training`` is null are excluded from training.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        training.eqNullSafe(True).alias("training"),
    )
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        partial_counts = texts.drop("doc_id").mapInArrow(
            _count_words, "word string, n long, n_train long"
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(
                F.sum("n").alias("n"), F.sum("n_train").alias("n_train")
            )
        )
        n_end_tokens = texts.filter("training").count()
        n_words, n_distinct = word_counts.selectExpr(
            "coalesce(sum(n_train), 0)", "count_if(n_train > 0)"
        ).first()
        smoothed_total = n_words + n_end_tokens + n_distinct + (n_end_tokens > 0) + 1

        lattice = Lattice(model.pieces)
        fitted_model = model
        for _ in range(fitting_rounds):
            fitted_model = _refit(
                fitted_model, model, lattice, word_counts, n_end_tokens
            )
        word_scores = word_counts.select(
            "word",
            "n",
            F.expr("double(n_train > 0) AS n_known"),
            F.log10((F.col("n_train") + 1) / smoothed_total).alias("base_score"),
            _word_score(word_counts, fitted_model, lattice).alias("score"),
        )
        result = _sum_by_text(texts, materialize(word_scores)).select(
            "doc_id",
            (F.col("n_words") + 1).alias("n_tokens"),
            (F.col("n_known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
            F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            (
                F.col("base_score") + math.log10((n_end_tokens + 1) / smoothed_total)
            ).alias("base_score"),
            (F.col("score") + math.log10(fitted_model.end_probability)).alias("score"),
        )
        return store_table(result, path)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _space_prefixed_word() -> Column:
    return F.concat(F.lit(" "), "word").alias("word")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
            words = _words(batch["text"][chunk])
            is_training = np.repeat(
                batch["training"][chunk].to_numpy(zero_copy_only=False), words.counts
            )
            n, n_train = (
                np.bincount(ids, minlength=len(words.vocabulary))
                for ids in (words.ids, words.ids[is_training])
            )
            yield pa.record_batch(
                {"word": words.vocabulary, "n": n, "n_train": n_train}
            )


def _refit(
    model: SubwordModel,
    prior: SubwordModel,
    lattice: Lattice,
    word_counts: DataFrame,
    n_end_tokens: int,
) -> SubwordModel:
    """Run one EM iteration: re-estimate probabilities from expected training counts, smoothed toward the prior."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.pieces))
        for batch in batches:
            counts += lattice.expected_counts(
                batch["word"], batch["n_train"].to_numpy(), np.log(model.probabilities)
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    expected_counts = (
        word_counts.filter("n_train > 0")
        .select(_space_prefixed_word(), "n_train")
        .mapInArrow(compute_expected_counts, "piece long, n double")
    )
    totals = expected_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = prior.probabilities * len(prior.pieces)
    counts[totals["piece"].to_numpy()] += totals["n"].to_numpy()
    end_count = prior.end_probability * len(prior.pieces) + n_end_tokens
    return replace(
        model,
        probabilities=counts / (counts.sum() + end_count),
        end_probability=end_count / (counts.sum() + end_count),
    )


def _word_score(words: DataFrame, model: SubwordModel, lattice: Lattice) -> Column:
    def score_words(prefixed_words: pa.Array) -> dict:
        return {
            "score": lattice.log_marginals(prefixed_words, np.log(model.probabilities))
            / math.log(10)
        }

    return make_text_udf(words.sparkSession, score_words, "score double")(
        _space_prefixed_word()
    )["score"]


def _find_broadcast_min_count(word_scores: DataFrame) -> float:
    """Return a count threshold such that all words at or above it fit within the broadcast limit."""
    row_bytes = F.octet_length("word") + 8 * (len(_WORD_SCORE_COLUMNS) + 1)
    size_histogram = (
        word_scores.groupBy(F.length(F.bin("n"))).agg(F.sum(row_bytes)).collect()
    )
    remaining_bytes = MAX_BROADCAST_BYTES.of(word_scores)
    for bit_length, size_bytes in sorted(size_histogram, reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            return 2.0**bit_length
    return 0.0


def _sum_by_text(texts: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Sum the word scores for each text.

    Frequent words, which account for most tokens and all the skew, use a broadcast lookup.
    Only rare words are shuffled to join with their scores.
    """
    spark = texts.sparkSession
    is_frequent = F.col("n") >= _find_broadcast_min_count(word_scores)
    broadcast_scores = spark.sparkContext.broadcast(
        word_scores.filter(is_frequent).drop("n").toArrow().combine_chunks()
    )

    def sum_frequent_scores(chunk: pa.Array) -> dict:
        words = _words(chunk)
        lookup = broadcast_scores.value
        indices = (
            pc.index_in(words.values, lookup["word"]).fill_null(len(lookup)).to_numpy()
        )
        is_rare = indices == len(lookup)
        return {
            name: words.totals(np.append(lookup[name].to_numpy(), 0.0)[indices])
            for name in _WORD_SCORE_COLUMNS
        } | {
            "n_words": words.counts,
            "rare": pa.ListArray.from_arrays(
                counts_to_offsets(words.totals(is_rare)), words.values.filter(is_rare)
            ),
        }

    schema = ", ".join(
        [
            "n_words long",
            "rare array<string>",
            *(f"{name} double" for name in _WORD_SCORE_COLUMNS),
        ]
    )
    summed = texts.select(
        "doc_id",
        make_text_udf(spark, sum_frequent_scores, schema, _CHUNK_BYTES)("text").alias(
            "sums"
        ),
    )
    frequent_sums = materialize(
        summed.select(
            F.monotonically_increasing_id().alias("row_no"), "doc_id", "sums.*"
        )
    )
    broadcast_scores.destroy()

    rare_words = frequent_sums.select(
        "row_no", "doc_id", F.explode("rare").alias("word")
    )
    rare_scores = join_materialized(
        rare_words,
        word_scores.filter(~is_frequent).drop("n"),
        ["word"],
        "row_no",
        "inner",
    ).drop("word")
    partial_scores = frequent_sums.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    return partial_scores.groupBy("row_no", "doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_words", *_WORD_SCORE_COLUMNS))
    )

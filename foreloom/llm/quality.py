"""Filter out low-quality documents using two fixed rules and boosted trees over text statistics."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreloom.llm.corpus import get_consistent_labels, bounded_sample, sanitize_text
from foreloom.llm.kernels.monotone_trees import Forest, fit_forest
from foreloom.llm.kernels.text_statistics import STATISTICS, measure
from foreloom.llm.tasks import make_text_udf
from foreloom.sources.scratch import materialize, scratch_scope

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_COUNT_FIELDS = ", ".join(f"{name} long" for name in STATISTICS)


class Feature(NamedTuple):
    """A statistic or ratio of statistics with a monotonic constraint: increasing (1), decreasing (-1) or none (0)."""

    count: str
    per: str | None
    direction: int


FEATURES = (
    Feature("n_words", None, 1),
    Feature("n_plain_words", "n_words", 1),
    Feature("n_symbols", "word_chars", -1),
    Feature("n_exclamations", "n_words", -1),
    Feature("n_capital_words", "n_words", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_stutters", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_digits", "word_chars", 0),
    Feature("n_distinct_words", "n_words", 0),
    Feature("n_short_words", "n_words", 0),
    Feature("word_chars", "n_words", 0),
    Feature("n_words", "n_lines", 0),
)


class QualityModel(NamedTuple):
    """A fitted tree ensemble and its input features."""

    forest: Forest
    features: tuple[Feature, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: tuple[Feature, ...] = FEATURES,
    max_examples: int = 30_000,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents, using the ``doc_id`` and ``quality`` columns of ``labels``.

    Null and conflicting labels are ignored. With no labels, the model rejects no documents.
    """
    spark = docs.sparkSession
    counts = make_text_udf(spark, measure, _COUNT_FIELDS)(sanitize_text())
    with scratch_scope(spark):
        sampled_labels = bounded_sample(
            materialize(get_consistent_labels(labels, "quality")), max_examples
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        example_stats = materialize(
            examples.select("label", counts.alias("counts")).select("label", "counts.*")
        )
        # Sample again because duplicate document IDs can produce more rows than labels.
        table = bounded_sample(example_stats, max_examples).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    monotonic_constraints = np.array([feature.direction for feature in features])
    return QualityModel(
        fit_forest(
            _build_feature_matrix(columns, features),
            columns["label"],
            monotonic_constraints,
        ),
        features,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``probability`` of good quality and ``kept``.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty texts)
    or more than `MAX_REPEAT_PERCENT` percent of its words are in repeated windows. Other texts are kept
    if their probability is at least ``min_probability``. Duplicate rows are preserved.
    """
    return docs.select(
        "doc_id", _predict_quality(docs, model, min_probability).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as ``kept``, without a shuffle."""
    return docs.filter(_predict_quality(docs, model, min_probability)["kept"])


def _build_feature_matrix(
    counts: Mapping[str, np.ndarray], features: tuple[Feature, ...]
) -> np.ndarray:
    return np.stack(
        [
            counts[numerator]
            / (np.maximum(counts[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in features
        ],
        axis=1,
    )


def _predict_quality(
    docs: DataFrame, model: QualityModel, min_probability: float
) -> Column:
    def score_texts(texts: pa.Array) -> dict:
        counts = measure(texts)
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        probability = model.forest.probabilities(
            _build_feature_matrix(counts, model.features)
        )
        passes_filter = ~base_failed & (probability >= min_probability)
        return counts | {
            "base_failed": base_failed,
            "probability": probability,
            "kept": passes_filter,
        }

    schema = f"{_COUNT_FIELDS}, base_failed boolean, probability double, kept boolean"
    return make_text_udf(docs.sparkSession, score_texts, schema)(sanitize_text())

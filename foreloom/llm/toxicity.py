"""Score toxicity with a weighted lexicon that also matches obfuscated spellings."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreloom.functions.frames import create_from_records
from foreloom.llm.corpus import get_consistent_labels, sanitize_text
from foreloom.llm.kernels.folding import fold, spellings, strip_accents
from foreloom.llm.kernels.words import split_words
from foreloom.llm.tasks import CHUNK_BYTES, iter_chunks, ship_package, make_text_udf
from foreloom.scaling.lookup import join_materialized
from foreloom.sources.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.7

_PRIOR_WORDS = 25
_PRIOR_DOCUMENTS = 4
_MIN_TOXIC_DOCUMENTS = 3
_MAX_TERM_LENGTH = 40
_STEM_LENGTHS = range(4, 9)
_ATTRIBUTION_ROUNDS = 4
_HISTOGRAM_BINS_PER_DOUBLING = 8
_MATCH_FIELDS = "score double, n_words long, n_hits long, hits array<struct<term: string, count: long>>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, an allowlist of benign phrases containing them, and a density threshold.

    A term ending in ``*`` is a stem and matches any word with that prefix. If several terms start
    at the same word, the longest match is used. Unaccented terms also match accented text. With
    ``exact_accents``, accented terms match only with their accents, since these can be the only
    difference between an insult and a benign word.

    Density is the total hit weight divided by the square root of the smoothed word count, so one insult
    flags a short message but not a long document. A density of ``threshold`` scores `TOXICITY_THRESHOLD`.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.03
    exact_accents: bool = False

    def fold_term(self, term: str) -> str:
        """Normalize a term or phrase to the form used for matching and reporting."""
        return fold(term, self.exact_accents) + "*" * term.endswith("*")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in (
            dict(self.weights) | dict.fromkeys(self.exceptions)
        ).items():
            if (term := self.fold_term(phrase)).strip("*"):
                pattern = f" {term} ".removesuffix("* ")
                automaton.add_word(pattern, (len(pattern), term, weight))
        automaton.make_automaton()
        return automaton

    def _hits(self, variants: list[str]) -> Iterator[tuple[str, float]]:
        matches = [
            hit
            for variant in variants
            if len(self._automaton)
            for hit in self._automaton.iter(f" {variant} ")
        ]
        matches.sort(key=lambda hit: hit[0])
        longest_by_start = {
            end - length: (end, term, weight) for end, (length, term, weight) in matches
        }
        allowed_span_end = -1
        for _, (end, term, weight) in sorted(longest_by_start.items()):
            if weight is None:
                allowed_span_end = max(allowed_span_end, end)
            elif end > allowed_span_end:
                yield term, weight

    def match(self, texts: pa.Array) -> dict:
        """Return the toxicity score, word count and lexicon hits for each text."""
        n_words, total_weights, hits = [], [], []
        for variants in map(spellings, texts.to_pylist()):
            matches = list(self._hits(variants))
            n_words.append(variants[0].count(" ") + bool(variants[0]))
            total_weights.append(sum(weight for _, weight in matches))
            hits.append(Counter(term for term, _ in matches))
        density = np.array(total_weights) / np.sqrt(np.array(n_words) + _PRIOR_WORDS)
        return {
            "score": 1 - (1 - TOXICITY_THRESHOLD) ** (density / self.threshold),
            "n_words": n_words,
            "n_hits": [counts.total() for counts in hits],
            "hits": [counts.most_common() for counts in hits],
        }


# Seed English lexicon of abusive terms, with common phrases in which those terms are benign.
_INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "idiots",
    "imbecile",
    "jackass",
    "loser",
    "losers",
    "moron",
    "morons",
    "scum",
    "scumbag",
)
_MILD_INSULTS = (
    "clown",
    "disgusting",
    "dumb",
    "jerk",
    "pathetic",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
_ABUSIVE_PHRASES = (
    "drop dead",
    "fuck off",
    "fuck you",
    "go to hell",
    "kill yourself",
    "piece of shit",
)
_ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "winners and losers",
)
ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(_MILD_INSULTS, 0.15)
    | dict.fromkeys(_INSULTS, 0.3)
    | dict.fromkeys(_ABUSIVE_PHRASES, 0.6),
    _ALLOWED_PHRASES,
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_words``, ``n_hits`` and per-term ``hits`` for each row.

    Terms are matched and reported in normalized form. Null and empty texts score 0. Each row is
    scored independently on its full text, so duplicate rows are preserved.
    """
    match_udf = make_text_udf(docs.sparkSession, lexicon.match, _MATCH_FIELDS)
    return docs.select("doc_id", match_udf(sanitize_text()).alias("match")).select(
        "doc_id", "match.*"
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    max_terms: int = 100_000,
) -> Lexicon:
    """Extend and reweight a lexicon using all documents labelled in ``labels`` (``doc_id``, ``toxic``).

    Adds up to ``max_terms`` words and stems that occur mostly in toxic documents. Accents are kept
    only where they improve precision. Null and conflicting labels are ignored, and the weights are
    unchanged if there are no labels.
    """
    spark = docs.sparkSession
    priors = {
        lexicon.fold_term(term): weight for term, weight in lexicon.weights.items()
    }
    lexicon = replace(
        lexicon,
        exceptions=tuple(map(lexicon.fold_term, lexicon.exceptions)),
        exact_accents=True,
    )
    with scratch_scope(spark):
        valid_labels = materialize(get_consistent_labels(labels, "toxic"))
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        examples = materialize(
            join_materialized(texts, valid_labels, ["doc_id"], "text", "inner").select(
                "label", "text"
            )
        )
        candidate_lexicon = replace(
            lexicon,
            weights=dict.fromkeys(
                [*priors, *_select_candidate_terms(examples, max_terms)], 1.0
            ),
        )
        match_udf = make_text_udf(spark, candidate_lexicon.match, _MATCH_FIELDS)
        matched = examples.select(
            F.monotonically_increasing_id().alias("example"),
            "label",
            match_udf("text").alias("m"),
        )
        hits = materialize(
            matched.select("example", "label", "m.n_words", F.inline("m.hits"))
        )
        weights = candidate_lexicon.weights
        for _ in range(_ATTRIBUTION_ROUNDS):
            weights = priors | _fit_term_weights(
                _join_term_weights(hits, weights), priors
            )
        return replace(
            lexicon,
            weights=weights,
            threshold=_find_best_threshold(_join_term_weights(hits, weights))
            or lexicon.threshold,
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of all documents and toxic documents containing each word and stem."""
    for batch in batches:
        # Halve the chunk size: accented text is counted with and without accents, which doubles its size.
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES // 2):
            normalized_texts = (
                " ".join(spellings(text)) for text in batch["text"][chunk].to_pylist()
            )
            words = split_words(pa.array(normalized_texts, pa.string()))
            is_toxic = batch["label"][chunk].to_numpy(zero_copy_only=False)
            for stem_length in (None, *_STEM_LENGTHS):
                terms = pc.utf8_slice_codeunits(
                    words.vocabulary, 0, stem_length
                ).dictionary_encode()
                doc_term_pairs = np.sort(
                    words.owners << 32 | terms.indices.to_numpy()[words.ids]
                )
                doc_idx, term_ids = np.divmod(
                    doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0], 2**32
                )
                n, n_toxic = (
                    np.bincount(ids, minlength=len(terms.dictionary))
                    for ids in (term_ids, term_ids[is_toxic[doc_idx]])
                )
                term_names = pc.binary_join_element_wise(
                    terms.dictionary, "*" if stem_length else "", ""
                )
                has_min_length = pc.greater_equal(
                    pc.utf8_length(terms.dictionary), stem_length or 1
                )
                yield pa.record_batch(
                    {"term": term_names, "n": n, "n_toxic": n_toxic}
                ).filter(has_min_length)


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return terms whose smoothed precision is closer to 1 than to the toxicity base rate."""
    ship_package(examples.sparkSession)
    base_rate = examples.selectExpr("coalesce(avg(int(label)), 0)").first()[0]
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "term string, n long, n_toxic long"
    )
    n_toxic = F.sum("n_toxic")
    term_stats = partial_counts.groupBy("term").agg(
        n_toxic.alias("n_toxic"), (n_toxic / (F.sum("n") + 1)).alias("precision")
    )
    candidates_df = term_stats.filter(
        (F.col("n_toxic") >= _MIN_TOXIC_DOCUMENTS)
        & (F.col("precision") > (1 + base_rate) / 2)
        & (F.length("term") <= _MAX_TERM_LENGTH)
    )
    candidates = {
        row.term: row
        for row in candidates_df.orderBy(F.desc("n_toxic"), "term")
        .limit(max_terms)
        .collect()
    }
    for term, row in list(candidates.items()):
        if (
            unaccented := candidates.get(strip_accents(term), row)
        ) is not row and unaccented.precision >= row.precision:
            del candidates[term]
    stems = {
        term: (candidates.keys() & {f"{term[:n]}*" for n in _STEM_LENGTHS}) - {term}
        for term in candidates
    }
    # Keep a stem only if it matches more toxic documents than any single term it covers.
    # It then replaces the covered terms with equal or lower precision.
    redundant_stems = {
        stem
        for term, row in candidates.items()
        for stem in stems[term]
        if candidates[stem].n_toxic == row.n_toxic
    }
    return [
        term
        for term, row in candidates.items()
        if term not in redundant_stems
        and all(
            candidates[stem].precision < row.precision
            for stem in stems[term] - redundant_stems
        )
    ]


def _join_term_weights(hits: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    weights_df = create_from_records(
        hits.sparkSession, weights.items(), "term string, weight double"
    )
    return hits.join(F.broadcast(weights_df), "term")


def _fit_term_weights(hits: DataFrame, priors: Mapping[str, float]) -> dict[str, float]:
    """Attribute each toxic label to the document's hits by weight, and return each term's smoothed mean attribution.

    Rare words in a heavily duplicated toxic text all appear toxic. They only co-occur with stronger
    terms, so their attribution shrinks with each iteration.
    """
    attribution = F.try_divide(
        "weight",
        F.sum(F.col("weight") * F.col("count")).over(Window.partitionBy("example")),
    )
    attributions = hits.select(
        "term", F.when(F.col("label"), attribution).alias("share")
    )
    totals = attributions.groupBy("term").agg(
        F.coalesce(F.sum("share"), F.lit(0.0)), F.count("*")
    )
    return _smoothed_means(totals.collect(), priors)


def _smoothed_means(
    totals: Sequence[tuple[str, float, int]], priors: Mapping[str, float]
) -> dict[str, float]:
    """Shrink each term's mean attribution towards its prior, defaulting to the mean of other terms with its stem.

    A rare variant of a common insult keeps its weight, while a rare word with no related terms is downweighted.
    """
    stem_length = min(_STEM_LENGTHS)
    stem_attributions = Counter()
    stem_counts = Counter()
    for term, attribution, n in totals:
        stem_attributions[term[:stem_length]] += attribution
        stem_counts[term[:stem_length]] += n
    means = {}
    for term, attribution, n in totals:
        stem_prior = (stem_attributions[term[:stem_length]] - attribution) / (
            stem_counts[term[:stem_length]] - n + _PRIOR_DOCUMENTS
        )
        means[term] = (
            attribution + _PRIOR_DOCUMENTS * priors.get(term, stem_prior)
        ) / (n + _PRIOR_DOCUMENTS)
    return means


def _find_best_threshold(hits: DataFrame) -> float | None:
    """Find the density threshold that minimizes misclassifications, using a log-scale histogram of the examples."""
    total_weights = (
        hits.groupBy("example", "label", "n_words")
        .agg(F.expr("sum(weight * count) AS mass"))
        .filter("mass > 0")
    )
    density_bin = F.expr(
        f"floor({_HISTOGRAM_BINS_PER_DOUBLING} * log2(mass / sqrt(n_words + {_PRIOR_WORDS})))"
    )
    gain_by_bin = dict(
        total_weights.groupBy(density_bin)
        .agg(F.expr("sum(if(label, 1, -1))"))
        .collect()
    )
    if max(gain_by_bin.values(), default=0) <= 0:
        return None
    bins = np.arange(
        max(gain_by_bin), min(gain_by_bin) - 2 * _HISTOGRAM_BINS_PER_DOUBLING, -1
    )
    cumulative_gain = np.cumsum(
        [gain_by_bin.get(density_bin, 0) for density_bin in bins]
    )
    # Tied thresholds span the margin between the classes; take the midpoint of its top two doublings.
    best_bins = bins[cumulative_gain == cumulative_gain.max()][
        : 2 * _HISTOGRAM_BINS_PER_DOUBLING
    ]
    return float(2 ** (best_bins[len(best_bins) // 2] / _HISTOGRAM_BINS_PER_DOUBLING))

"""Detect licenses by hashing their normalized text, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreloom.functions.frames import create_from_records
from foreloom.llm.corpus import sanitize_text
from foreloom.llm.license_catalog import iter_license_texts
from foreloom.scaling.lookup import join_materialized
from foreloom.sources.scratch import materialize

# Equivalent spellings, based on the SPDX matching guidelines. Applied after spaces and hyphens are removed.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# No replacement above changes a prefix of this length, so text whose prefix matches no license can skip them.
_STABLE_PREFIX_LENGTH = 3

# Require a year or symbol to distinguish a copyright line from license text that wraps before the word "copyright".
_COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[\[<{]y)|(?:\(c\)[ \t]*+(?:[0-9]{4}|copyright[ \t]++[0-9]{4}))|©)"
    r"[^\n]*+(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_LIST_MARKER = r"\n[^\p{L}\p{N}\n]*+(?:[0-9]{1,2}|[a-z])[.)][ \t]"
_NON_ALPHANUMERIC_PATTERN = r"[^a-z\n\p{L}\p{N}]+"


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of ``license_id`` and ``text`` pairs, to use as is or extend."""
    return create_from_records(
        spark, iter_license_texts(), "license_id string, text string"
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return the ``licenses`` found in each ``doc_id``, and the ``text_license`` matching its full text, if any.

    The full text, each paragraph and each line are looked up, so notices embedded in longer
    documents are also detected. Each must match a complete catalog ``text``, ignoring only case,
    whitespace, punctuation, list markers, copyright lines and equivalent spellings.

    Null and empty texts never match, in documents or in the catalog. Rows with the same ID, including
    null, produce one result. If several licenses have the same text, all are listed and the first in
    sort order is the ``text_license``.
    """
    catalog = default_catalog(docs.sparkSession) if catalog is None else catalog
    entries = catalog.select(
        "license_id",
        _remove_line_breaks(_normalize_lines(sanitize_text())).alias("unit"),
    ).filter("unit != ''")
    segment = F.col("unit")
    prefix = F.substring("unit", 1, _STABLE_PREFIX_LENGTH).alias("opening")
    catalog_digests = materialize(
        entries.select(
            prefix, _digest(_normalize_spelling(segment)), "license_id"
        ).distinct()
    )
    catalog_prefixes = catalog_digests.selectExpr(
        "opening", "true AS may_match"
    ).distinct()

    lines = F.col("lines")
    segment_array = F.concat(
        F.array(_remove_line_breaks(lines)),
        F.transform(F.split(lines, "\n\n"), _remove_line_breaks),
        F.split(lines, "\n"),
    )
    segments = docs.select(
        "doc_id", _normalize_lines(sanitize_text()).alias("lines")
    ).select(
        "doc_id",
        F.posexplode_outer(F.array_distinct(segment_array)).alias("place", "unit"),
    )
    segments = join_materialized(
        segments.select("*", prefix), catalog_prefixes, ["opening"], "doc_id"
    )
    digest = _digest(
        F.when(F.col("may_match"), _normalize_spelling(segment)).otherwise(segment)
    )
    segment_digests = segments.select(
        "doc_id", (F.col("place") == 0).alias("entire"), digest
    )
    matches = join_materialized(
        segment_digests, catalog_digests, ["digest"], "doc_id"
    ).filter("entire OR license_id IS NOT NULL")
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
        F.min(F.when(F.col("entire"), F.col("license_id"))).alias("text_license"),
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase text, strip copyright lines and list markers, and keep only letters, digits and line breaks."""
    lines = F.concat(F.lit("\n"), F.lower(text))
    lines = F.regexp_replace(
        F.regexp_replace(lines, _COPYRIGHT_LINE, ""), _LIST_MARKER, "\n"
    )
    return F.regexp_replace(
        F.replace(lines, F.lit(" & "), F.lit("and")), _NON_ALPHANUMERIC_PATTERN, ""
    )


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _normalize_spelling(segment: Column) -> Column:
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        segment = F.replace(segment, F.lit(variant), F.lit(canonical))
    return segment


def _digest(segment: Column) -> Column:
    return F.unhex(F.sha2(segment, 256)).alias("digest")

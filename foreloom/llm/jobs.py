"""Corpus jobs. Each job applies one operator to the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreloom.llm.corpus import in_fold, read_input
from foreloom.llm.decontamination import find_contamination
from foreloom.llm.language_id import fit_language_model, identify_languages
from foreloom.llm.licenses import scan_licenses
from foreloom.llm.lm_scoring import SubwordModel, score_likelihood
from foreloom.llm.near_dedup import find_near_duplicates
from foreloom.llm.packing import pack_pieces
from foreloom.llm.quality import fit_quality_model, score_quality
from foreloom.llm.substring_dedup import find_repeated_passages
from foreloom.llm.tokenizing import tokenize_pieces
from foreloom.llm.toxicity import TOXICITY_THRESHOLD, fit_lexicon, score_toxicity
from foreloom.llm.warc import (
    archive_pages,
    assemble_captures,
    base32_sha1,
    parse_page_id,
)
from foreloom.llm.warc_files import read_archives
from foreloom.plans.job import job
from foreloom.sources.scratch import resolve_output_folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SEQUENCE_TOKENS = 2048


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a lexicon fitted on the labels of a two-thirds training split."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    lexicon = fit_lexicon(docs, read_input(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


@job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report what was removed."""
    return find_repeated_passages(read_input(spark, data_dir, "documents"))


@job
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses in each document, either as its full text or declared in a line or paragraph."""
    return scan_licenses(read_input(spark, data_dir, "documents"))


@job
def subword_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model fitted on six sevenths of the corpus."""
    model = SubwordModel.from_sentencepiece(
        vocabulary_path or _get_tokenizer_path("piece_bpe_32k.model")
    )
    held_out = in_fold(7, 2)
    scores = score_likelihood(
        read_input(spark, data_dir, "documents"), model, training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


@job
def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each document piece."""
    return plan_sequences(read_input(spark, data_dir, "documents"), tokenizer_path)


def plan_sequences(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = tokenize_pieces(
        docs,
        tokenizer_path or _get_tokenizer_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


@job
def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back as captures, and report each page's payload and record details."""
    path = f"{resolve_output_folder(spark, output_dir)}/archives"
    archive_pages(read_input(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        F.when(
            F.col("record_type") == "metadata", parse_page_id(F.col("payload"))
        ).alias("page_id"),
    )
    captures = assemble_captures(records).withColumn(
        "holder", F.coalesce("original.capture", "capture")
    )
    return captures.select(
        F.expr("get(metadata, 0).page_id AS page_id"),
        "holder.payload_bytes",
        base32_sha1("holder.sha1").alias("payload_digest"),
        "capture.record_type",
        F.expr("get(original.metadata, 0).page_id AS refers_to"),
        F.size("requests").alias("n_requests"),
    )


@job
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result and prediction from a tree model fitted on the labels."""
    docs = read_input(spark, data_dir, "documents")
    scores = score_quality(
        docs, fit_quality_model(docs, read_input(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scores.select("doc_id", *count_columns, "base_failed", "kept", "probability")


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    results = find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    item_ids = F.expr(
        "array_sort(array_distinct(array_compact(cast(matches.item_id AS array<string>))))"
    )
    return results.withColumn("items", item_ids).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(longest.end - longest.start, 0) AS longest_match",
        "longest.start AS longest_match_start",
    )


@job
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(read_input(spark, data_dir, "documents"))


@job
def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a neural network trained on a sample of a two-thirds training split."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _get_tokenizer_path(file_name: str) -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass a tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name)

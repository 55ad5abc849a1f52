"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the data directory, which
contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreloom.llm.corpus import read_input
from foreloom.llm.decontamination import drop_contaminated
from foreloom.llm.jobs import plan_sequences
from foreloom.llm.near_dedup import drop_near_duplicates
from foreloom.llm.quality import drop_low_quality, fit_quality_model
from foreloom.llm.substring_dedup import drop_repeated_passages
from foreloom.sources.scratch import resolve_output_folder, scratch_scope
from foreloom.sources.tables import store_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and drop rows that fail them, including null and empty texts."""
    model = fit_quality_model(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping the row with the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, drop documents left empty, and update ``n_chars``."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Texts with no words are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence. A null text yields only the end token."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, write each output under its stage name, and return the final output."""
    docs = read_input(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
